SELECT pid, date_trunc('week', collection_date)::DATE - 7 * weeks_back::INTEGER AS window_start,
       count(*) AS draws, sum(volume_drawn) AS volume_drawn
FROM (SELECT *, unnest(range(8)) AS weeks_back FROM {{build_draws}})
WHERE pid IS NOT NULL
GROUP BY 1, 2
