WITH visits AS (
    SELECT DISTINCT schedule_id, pid, clinic_date
    FROM {{schedule_prep}} AS prepared JOIN schedules USING (schedule_id)
    WHERE pid IS NOT NULL AND clinic_date IS NOT NULL
)
SELECT schedule_id, visits.pid, clinic_date, max(collection_date) AS last_collection_date,
       sum(volume_drawn) FILTER (collection_date >= clinic_date - 56) AS actual_volume,
       sum(volume_drawn) FILTER (collection_date >= clinic_date - 56 AND entered_at < clinic_date)
           AS known_volume
FROM visits
LEFT JOIN {{entered_draws}} AS draw ON draw.pid = visits.pid AND collection_date < clinic_date
GROUP BY ALL
