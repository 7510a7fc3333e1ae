SELECT * FROM (
    SELECT 'disease' AS breakdown, cancer_type AS series, month_end, cumulative_accruals
    FROM {{accruals_by_disease}}
    UNION ALL
    SELECT 'clinic', clinic, month_end, cumulative_accruals FROM {{accruals_by_clinic}}
)
WHERE month_end > DATE '2024-07-01' - 200
