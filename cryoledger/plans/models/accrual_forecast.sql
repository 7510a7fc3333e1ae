WITH past AS (
    SELECT cancer_type, date_diff('month', DATE '2024-07-01', initial_visit::DATE) AS month_no,
           count(*) AS accrued
    FROM {{accruals}}
    WHERE cancer_type IS NOT NULL AND initial_visit < DATE '2024-07-01'
    GROUP BY ALL
),
all_months AS (
    SELECT cancer_type, unnest(range(min(month_no), 0)) AS month_no FROM past GROUP BY cancer_type
),
trends AS (
    SELECT cancer_type, sum(accrued) AS total,
           if(count(*) = 1, 0, regr_slope(coalesce(accrued, 0), month_no)) AS slope,
           if(count(*) = 1, total, regr_intercept(coalesce(accrued, 0), month_no)) AS intercept,
           unnest(range(6)) AS ahead
    FROM all_months LEFT JOIN past USING (cancer_type, month_no)
    GROUP BY cancer_type
)
SELECT cancer_type, last_day(DATE '2024-07-01' + to_months(ahead::INTEGER)) AS month_end,
       greatest(intercept + slope * ahead, 0) AS expected_accruals,
       total + sum(expected_accruals) OVER (PARTITION BY cancer_type ORDER BY ahead)
           AS expected_cumulative
FROM trends
