WITH draws AS (
    SELECT pid, collection_date::DATE AS drawn_on, volume_drawn FROM {{build_draws}}
)
SELECT pid, collection_day, sum(volume_drawn) FILTER (drawn_on = collection_day) AS day_volume,
       sum(volume_drawn) AS volume_8wk, count(*) AS draws_8wk
FROM (SELECT DISTINCT pid, drawn_on AS collection_day FROM draws) AS draw_days
JOIN draws USING (pid)
WHERE drawn_on BETWEEN collection_day - 56 AND collection_day
GROUP BY ALL
