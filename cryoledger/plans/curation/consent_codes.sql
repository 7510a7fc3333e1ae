-- The consent log with its four codes read as numbers.
SELECT *,
       (cancer_type IS NOT NULL AND cancer_code IS NULL)
       OR (consent_to_biorepository IS NOT NULL AND bank_code IS NULL)
       OR (consent_to_blood IS NOT NULL AND blood_code IS NULL)
       OR (medical_oncologist IS NOT NULL AND doctor_code IS NULL) AS has_bad_code
FROM (
    SELECT *,
           {{whole_number cancer_type}} AS cancer_code,
           {{whole_number consent_to_biorepository}} AS bank_code,
           {{whole_number consent_to_blood}} AS blood_code,
           {{whole_number medical_oncologist}} AS doctor_code
    FROM consent_log
)
