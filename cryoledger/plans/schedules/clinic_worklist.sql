WITH entries AS (FROM {{build_tracking}}),
due AS (
    SELECT DISTINCT schedule_id, clinic_date, line_no, first_name, last_name, pid
    FROM {{schedule_prep}} AS prepared JOIN schedules USING (schedule_id)
    WHERE clinic_date >= DATE '2024-07-01'
      AND regexp_matches(first_name || last_name, '[^ \t\r\x{a0}]')
),
in_force AS (
    SELECT pid, clinic_date, consent_to_biorepository AS to_store, consent_to_blood AS to_draw
    FROM due JOIN entries USING (pid)
    WHERE initial_visit::DATE <= clinic_date
    QUALIFY rank() OVER (PARTITION BY pid, clinic_date ORDER BY initial_visit::DATE DESC) = 1
),
answers AS (
    SELECT pid, clinic_date,
           bool_or(to_store IN ('No', 'No_SeeComment') OR to_draw = 'No') AS refused,
           bool_and(coalesce(to_store = 'Yes' AND to_draw = 'Yes', false)) AS agreed
    FROM in_force GROUP BY ALL
)
SELECT schedule_id, clinic_date, line_no, first_name, last_name, pid,
       count(*) OVER (PARTITION BY schedule_id, line_no) > 1 AS ambiguous,
       CASE WHEN pid IS NULL THEN 'identify'
            WHEN agreed THEN CASE WHEN volume_drawn_8wk >= 50 THEN 'rest' ELSE 'draw' END
            WHEN refused THEN 'leave'
            ELSE 'ask' END AS action,
       CASE WHEN pid IS NOT NULL THEN greatest(50 - coalesce(volume_drawn_8wk, 0), 0) END
           AS allowance_ml,
       CASE WHEN pid IS NOT NULL THEN nullif(concat_ws(',',
           CASE WHEN whole_blood IS NULL THEN 'Whole Blood (for DNA)' END,
           CASE WHEN plasma IS NULL THEN 'Plasma' END,
           CASE WHEN serum IS NULL THEN 'Serum' END,
           CASE WHEN pax IS NULL THEN 'PAX' END,
           CASE WHEN pbmc IS NULL THEN 'PBMC' END), '') END AS missing_types
FROM due
LEFT JOIN answers USING (pid, clinic_date)
LEFT JOIN {{patient_draw_summary}} AS given USING (pid)
