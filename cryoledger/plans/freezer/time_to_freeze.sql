SELECT processor, processing_type, count(*) AS handlings, avg(delay) AS mean_minutes,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_minutes,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_minutes,
       max(delay) AS max_minutes
FROM {{handling_delays}}
GROUP BY processor, processing_type
