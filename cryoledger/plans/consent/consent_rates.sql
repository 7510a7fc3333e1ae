WITH approaches AS (
    SELECT pid, consent_to_biorepository AS answer, year(initial_visit)::INTEGER AS visit_year,
           unnest(['clinic', 'medical_oncologist', 'consented_by', 'cancer_type']) AS breakdown,
           unnest([clinic, medical_oncologist, consented_by, cancer_type]) AS series
    FROM {{build_tracking}}
    WHERE initial_visit IS NOT NULL
)
SELECT breakdown, series, visit_year, count(DISTINCT pid) AS asked,
       count(DISTINCT pid) FILTER (answer = 'Yes') AS consented,
       count(DISTINCT pid) FILTER (answer IN ('Yes', 'Re-Approach')) - consented AS to_reapproach,
       consented / asked AS consent_rate
FROM approaches
WHERE series IS NOT NULL
GROUP BY breakdown, series, ROLLUP (visit_year)
