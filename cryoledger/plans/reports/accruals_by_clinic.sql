WITH monthly AS (SELECT clinic, month_end, count(*) AS accrued FROM {{accruals}} GROUP BY ALL),
points AS (
    SELECT clinic, unnest((SELECT list(DISTINCT month_end) FROM monthly)) AS month_end
    FROM (SELECT DISTINCT clinic FROM monthly)
)
SELECT *,
       (SELECT coalesce(sum(accrued), 0)::BIGINT FROM monthly
        WHERE monthly.clinic = points.clinic AND monthly.month_end <= points.month_end)
           AS cumulative_accruals
FROM points
