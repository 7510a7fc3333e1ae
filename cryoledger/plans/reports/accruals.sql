-- The tracking rows that count as enrolments.
SELECT *, last_day(initial_visit) AS month_end
FROM {{build_tracking}}
WHERE consent_to_biorepository = 'Yes' AND initial_visit IS NOT NULL
