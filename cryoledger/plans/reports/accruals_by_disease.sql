WITH monthly AS (
    SELECT cancer_type, month_end, count(*) AS accrued
    FROM {{accruals}} WHERE cancer_type IS NOT NULL GROUP BY ALL
),
points AS (
    SELECT cancer_type, unnest((SELECT list(DISTINCT month_end) FROM monthly)) AS month_end
    FROM (SELECT DISTINCT cancer_type FROM monthly)
)
SELECT *,
       (SELECT coalesce(sum(accrued), 0)::BIGINT FROM monthly
        WHERE monthly.cancer_type = points.cancer_type AND monthly.month_end <= points.month_end)
           AS cumulative_accruals
FROM points
