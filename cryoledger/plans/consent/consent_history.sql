WITH answers AS (
    SELECT pid, initial_visit, min(consent_to_biorepository) AS consent
    FROM {{build_tracking}}
    WHERE initial_visit IS NOT NULL AND consent_to_biorepository IS NOT NULL
    GROUP BY ALL
),
changes AS (
    FROM answers
    QUALIFY consent IS DISTINCT FROM lag(consent) OVER (PARTITION BY pid ORDER BY initial_visit)
)
SELECT pid, initial_visit AS valid_from,
       lead(initial_visit) OVER (PARTITION BY pid ORDER BY initial_visit) AS valid_to, consent
FROM changes
