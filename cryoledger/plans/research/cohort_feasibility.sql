WITH stock AS (SELECT pid, {{standard_type processing_type}} AS kind FROM {{available_aliquots}}),
flagged AS (
    SELECT cancer_type, pid,
           count(*) FILTER (kind = 'Whole Blood (for DNA)') > 0 AS has_whole_blood,
           count(*) FILTER (kind = 'Plasma') > 0 AS has_plasma,
           count(*) FILTER (kind = 'Serum') > 0 AS has_serum,
           count(*) FILTER (kind = 'PAX') > 0 AS has_pax,
           count(*) FILTER (kind = 'PBMC') > 0 AS has_pbmc
    FROM {{consenting_patients}} AS consenting
    JOIN (SELECT DISTINCT pid, cancer_type FROM {{build_tracking}}) AS diagnoses USING (pid)
    LEFT JOIN stock USING (pid)
    WHERE cancer_type IS NOT NULL
    GROUP BY cancer_type, pid
),
combinations AS (SELECT * EXCLUDE (pid), count(*) AS patients FROM flagged GROUP BY ALL)
SELECT *,
       (SELECT sum(patients)::BIGINT FROM combinations AS other
        WHERE other.cancer_type = own.cancer_type
          AND other.has_whole_blood >= own.has_whole_blood AND other.has_plasma >= own.has_plasma
          AND other.has_serum >= own.has_serum AND other.has_pax >= own.has_pax
          AND other.has_pbmc >= own.has_pbmc) AS patients_at_least
FROM combinations AS own
