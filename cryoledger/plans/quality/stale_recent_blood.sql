SELECT pid, logged_day, drawn_day,
       CASE WHEN logged_day IS NULL THEN 'not_logged' WHEN drawn_day IS NULL THEN 'no_draw'
            WHEN logged_day < drawn_day THEN 'log_behind' ELSE 'log_ahead' END AS status
FROM (SELECT pid, max({{typed_timestamp most_recent_blood}})::DATE AS logged_day
      FROM {{build_tracking}} GROUP BY pid) AS logged
LEFT JOIN (SELECT pid, max(collection_date)::DATE AS drawn_day FROM {{build_draws}} GROUP BY pid)
     AS drawn USING (pid)
WHERE logged_day IS DISTINCT FROM drawn_day
