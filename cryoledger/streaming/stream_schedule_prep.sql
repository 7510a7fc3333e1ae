WITH lines AS (
    SELECT schedule_id, line_no, count(DISTINCT pid) AS patients,
           bool_or(consent_to_biorepository = 'NotFoundInCRT') AS stranger,
           count(*) FILTER (consent_to_biorepository = 'Yes' AND consent_to_blood = 'Yes')
               = count(*) AS agreed,
           max(volume_drawn_8wk) AS volume
    FROM {{schedule_prep}}
    GROUP BY schedule_id, line_no
)
SELECT schedule_id, count(line_no) AS line_count, count(*) FILTER (stranger) AS not_found,
       count(*) FILTER (patients > 1) AS ambiguous,
       count(*) FILTER (patients = 1 AND agreed) AS cleared,
       count(*) FILTER (volume > 0) AS recently_drawn
FROM schedules LEFT JOIN lines USING (schedule_id)
GROUP BY schedule_id
