SELECT 1 AS section_no, 'disease' AS section_name, cancer_type AS series, month_end AS period_end,
       cumulative_accruals AS cumulative_count
FROM {{accruals_by_disease}}
UNION ALL
SELECT 2, 'clinic', clinic, month_end, cumulative_accruals FROM {{accruals_by_clinic}}
UNION ALL
SELECT section_no, cancer_type, proc_type, collection_day, cumulative_samples
FROM {{sample_curves}} AS curves
JOIN (VALUES (3, 'Prostate'), (4, 'Renal'), (5, 'Bladder'), (6, 'Testicular'))
     AS sections(section_no, cancer_type) USING (cancer_type)
