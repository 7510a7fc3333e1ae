WITH entered_earlier AS (
    SELECT * FROM blood_draws WHERE entered_at IS NULL OR entered_at < TIMESTAMP '2024-01-01'
),
earlier AS (WITH blood_draws AS (FROM entered_earlier) FROM {{current_draw_records}}),
later AS (FROM {{current_draw_records}})
SELECT later.sp_id,
       CASE WHEN earlier.sp_id IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
       earlier.pid AS old_pid, later.pid AS new_pid,
       earlier.collection_date AS old_collection_date, later.collection_date AS new_collection_date,
       earlier.proc_type AS old_proc_type, later.proc_type AS new_proc_type
FROM later LEFT JOIN earlier ON earlier.sp_id = later.sp_id
WHERE earlier.sp_id IS NULL
   OR earlier.pid IS DISTINCT FROM later.pid
   OR earlier.collection_date IS DISTINCT FROM later.collection_date
   OR earlier.proc_type IS DISTINCT FROM later.proc_type
