WITH patients AS (FROM {{build_id_key}} WHERE pid IS NOT NULL),
by_mrn AS (SELECT mrn, count(DISTINCT pid) AS same_mrn FROM patients GROUP BY ALL),
by_name AS (
    SELECT first_name, last_name, count(DISTINCT pid) AS same_name FROM patients GROUP BY ALL
)
SELECT pid, count(*) AS key_rows, count(DISTINCT mrn) AS mrn_count,
       coalesce(max(same_mrn), 0) AS pids_per_mrn, coalesce(max(same_name), 0) AS pids_per_name
FROM patients LEFT JOIN by_mrn USING (mrn) LEFT JOIN by_name USING (first_name, last_name)
GROUP BY pid
HAVING key_rows > 1 OR mrn_count > 1 OR pids_per_mrn > 1 OR pids_per_name > 1
