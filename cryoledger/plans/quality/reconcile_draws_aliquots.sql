WITH mentions AS (
    SELECT sp_id AS id, pid, collection_date, true AS drawn FROM {{build_draws}}
    UNION ALL
    SELECT specimen_id, pid, collection_date, false FROM box_slots
)
SELECT translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS specimen_key,
       count(*) FILTER (drawn) AS draw_rows, count(*) FILTER (NOT drawn) AS slot_rows,
       CASE WHEN slot_rows = 0 THEN 'draw_only' WHEN draw_rows = 0 THEN 'freezer_only'
            WHEN count(DISTINCT pid) > 1 THEN 'pid_mismatch'
            WHEN count(DISTINCT collection_date::DATE) > 1 THEN 'date_mismatch'
            ELSE 'ok' END AS status
FROM mentions
WHERE specimen_key <> ''
GROUP BY specimen_key
