WITH asked AS (FROM {{requested_names}})
SELECT request_id, first_name, last_name, pid
FROM {{build_id_key}} AS patient
JOIN (SELECT DISTINCT request_id, last_name FROM asked) AS surnames USING (last_name)
JOIN (SELECT DISTINCT request_id, first_name FROM asked) AS forenames USING (request_id, first_name)
