WITH links AS (FROM {{patient_identity_clusters}}),
ballots AS (
    SELECT *, {{whole_number mrn}} AS number
    FROM (SELECT DISTINCT * FROM {{build_id_key}}) JOIN links USING (pid)
),
chosen AS (
    SELECT person_id, cluster_size,
           (SELECT number FROM ballots WHERE ballots.person_id = persons.person_id AND number > 0
            GROUP BY number ORDER BY count(*) DESC, number LIMIT 1) AS mrn_number,
           (SELECT [first_name, last_name] FROM ballots
            WHERE ballots.person_id = persons.person_id AND first_name || last_name IS NOT NULL
            GROUP BY first_name, last_name
            ORDER BY count(*) DESC, first_name, last_name LIMIT 1) AS name,
           (SELECT birth_date FROM ballots
            WHERE ballots.person_id = persons.person_id AND birth_date IS NOT NULL
            GROUP BY birth_date ORDER BY count(*) DESC, birth_date LIMIT 1) AS birth_date,
           (SELECT sex FROM ballots WHERE ballots.person_id = persons.person_id AND sex IS NOT NULL
            GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1) AS sex
    FROM (SELECT DISTINCT person_id, cluster_size FROM links) AS persons
),
filed AS (
    SELECT pid, 'consent' AS kind FROM consent_log
    UNION ALL SELECT pid, 'draw' FROM blood_draws
    UNION ALL SELECT pid, 'slot' FROM box_slots
    UNION ALL SELECT pid, 'mets' FROM mets_findings
)
SELECT person_id, cluster_size, mrn_number, name[1] AS first_name, name[2] AS last_name,
       birth_date, sex,
       count(*) FILTER (kind = 'consent') AS consent_rows,
       count(*) FILTER (kind = 'draw') AS draw_rows,
       count(*) FILTER (kind = 'slot') AS slot_rows,
       count(*) FILTER (kind = 'mets') AS mets_rows
FROM chosen JOIN links USING (person_id, cluster_size) LEFT JOIN filed USING (pid)
GROUP BY ALL
