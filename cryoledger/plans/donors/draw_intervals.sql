WITH points AS (
    SELECT *, drawn_on - lag(drawn_on) OVER (PARTITION BY pid, proc_type ORDER BY drawn_on) AS gap
    FROM (SELECT DISTINCT pid, proc_type, collection_date::DATE AS drawn_on FROM {{build_draws}})
    WHERE pid IS NOT NULL AND proc_type IS NOT NULL
)
SELECT pid, proc_type, count(*) AS time_points, min(drawn_on) AS first_day,
       max(drawn_on) AS last_day, median(gap)::DOUBLE AS median_gap,
       max(gap)::INTEGER AS longest_gap
FROM points
GROUP BY ALL
