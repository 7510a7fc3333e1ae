WITH paired AS (
    SELECT request_id, pid, count(*) AS line_count
    FROM {{requested_names}} AS asked
    JOIN (SELECT DISTINCT pid, first_name, last_name FROM {{build_id_key}}) AS patient
         USING (first_name, last_name)
    GROUP BY request_id, pid
)
SELECT DISTINCT request_id, pid, line_count IS NOT NULL AS asked_for,
       coalesce(line_count, 0) AS matching_lines
FROM {{resolve_by_names}} AS found LEFT JOIN paired USING (request_id, pid)
WHERE pid IS NOT NULL
