WITH registered AS (
    SELECT pid, first_name, last_name, first_name || ' ' || last_name AS full_name
    FROM {{build_id_key}}
    WHERE full_name IS NOT NULL
),
logged AS (
    SELECT DISTINCT pid, first_name, last_name, first_name || ' ' || last_name AS full_name
    FROM {{build_tracking}}
    WHERE full_name IS NOT NULL
)
SELECT pid, logged.first_name, logged.last_name, min(registered.full_name) AS registry_name,
       bool_or({{folded_name logged.full_name}} = {{folded_name registered.full_name}})
           AS only_layout
FROM logged JOIN registered USING (pid)
GROUP BY ALL
HAVING NOT bool_or(
    logged.first_name = registered.first_name AND logged.last_name = registered.last_name)
