SELECT pid, mrn, first_name, last_name, birth_date, sex,
       CASE registry WHEN 'p' THEN 'Prostate' WHEN 'r' THEN 'Renal'
                     WHEN 'b' THEN 'Bladder' WHEN 't' THEN 'Testicular' END AS db
FROM registry_patients
WHERE registry IN ('p', 'r', 'b', 't')
