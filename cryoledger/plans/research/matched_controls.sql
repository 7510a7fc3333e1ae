WITH demographics AS (
    SELECT pid, any_value(sex) AS sex, any_value(year(birth_date))::INTEGER AS birth_year
    FROM {{build_id_key}}
    GROUP BY pid
    HAVING count(DISTINCT sex) = 1 AND count(DISTINCT year(birth_date)) = 1
),
roles AS (
    SELECT pid,
           CASE WHEN bool_or(cancer_type IN ('Prostate', 'Renal', 'Bladder', 'Testicular'))
                THEN 'case' WHEN bool_or(cancer_type = 'Control') THEN 'control' END AS part
    FROM {{build_tracking}}
    GROUP BY pid
),
queues AS (
    SELECT *, row_number() OVER (PARTITION BY sex, birth_year, part ORDER BY pid) AS turn
    FROM {{consenting_patients}} AS consenting JOIN demographics USING (pid) JOIN roles USING (pid)
)
SELECT cases.pid AS case_pid, sex, birth_year, controls.pid AS control_pid
FROM (FROM queues WHERE part = 'case') AS cases
LEFT JOIN (FROM queues WHERE part = 'control') AS controls USING (sex, birth_year, turn)
