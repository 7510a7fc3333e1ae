WITH tracking AS (FROM {{build_tracking}}),
entry_days AS (
    SELECT pid, initial_visit::DATE AS entry_day,
           bool_and(coalesce(consent_to_blood, '') = 'Yes') AS agreed
    FROM tracking WHERE initial_visit IS NOT NULL GROUP BY ALL
),
checked AS (
    SELECT *,
           (SELECT max(entry_day) FROM entry_days
            WHERE entry_days.pid = draw.pid AND entry_day <= draw.collection_date::DATE)
               AS entry_day
    FROM {{build_draws}} AS draw
    WHERE pid IS NOT NULL
)
SELECT pid, sp_id, collection_date, proc_type, entry_day,
       CASE WHEN pid NOT IN (SELECT pid FROM tracking) THEN 'not_in_log'
            WHEN entry_day IS NULL THEN 'no_earlier_entry' ELSE 'not_yes' END AS reason
FROM checked LEFT JOIN entry_days USING (pid, entry_day)
WHERE agreed IS NOT TRUE
