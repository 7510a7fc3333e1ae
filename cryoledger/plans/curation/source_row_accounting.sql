WITH listed AS (SELECT pid, count(*) AS key_rows FROM {{build_id_key}} GROUP BY pid),
source_rows AS (
    SELECT 'registry_patients' AS source_table, pid,
           CASE WHEN registry IN ('p', 'r', 'b', 't') THEN 'kept' ELSE 'not_read' END AS settled
    FROM registry_patients
    UNION ALL
    SELECT 'blood_draws', pid,
           CASE WHEN collection_date IS NULL THEN 'no_date'
                WHEN {{typed_timestamp collection_date}} IS NULL THEN 'bad_date'
                ELSE 'kept' END
    FROM blood_draws
    UNION ALL
    SELECT 'consent_log', pid,
           CASE WHEN sheet NOT IN ('Clinic A', 'Clinic B', 'Clinic C') THEN 'not_read'
                WHEN pid IS NULL THEN 'no_pid'
                WHEN has_bad_code THEN 'bad_code' END
    FROM {{consent_codes}}
    UNION ALL
    SELECT 'box_slots', pid, CASE WHEN pid IS NULL THEN 'no_pid' END FROM box_slots
)
SELECT source_table,
       CASE WHEN settled IS NOT NULL THEN settled WHEN key_rows IS NULL THEN 'unmatched'
            WHEN key_rows = 1 THEN 'kept' ELSE 'multiplied' END AS outcome,
       count(*) AS input_rows,
       sum(CASE WHEN settled IS NULL THEN coalesce(key_rows, 1)
                WHEN settled = 'kept' THEN 1 ELSE 0 END)::BIGINT AS output_rows
FROM source_rows LEFT JOIN listed USING (pid)
GROUP BY 1, 2
