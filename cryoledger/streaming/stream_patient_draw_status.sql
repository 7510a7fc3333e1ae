SELECT pid, count(*) AS draws, sum(volume_drawn) AS total_volume,
       min(collection_date) AS first_collection_date, max(collection_date) AS last_collection_date,
       sum(volume_drawn) FILTER (collection_date = latest) AS last_volume
FROM (SELECT *, max(collection_date) OVER (PARTITION BY pid) AS latest FROM {{build_draws}})
WHERE pid IS NOT NULL
GROUP BY pid
