SELECT entry.pid, patient.mrn, entry.first_name, entry.last_name, initial_visit,
       CASE cancer_code WHEN 0 THEN 'Control' WHEN 1 THEN 'Prostate' WHEN 2 THEN 'Renal'
                        WHEN 3 THEN 'Bladder' WHEN 4 THEN 'Testicular'
                        ELSE cancer_code::VARCHAR END AS cancer_type,
       CASE bank_code WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' WHEN 2 THEN 'Re-Approach'
                      WHEN 3 THEN 'No_SeeComment'
                      ELSE bank_code::VARCHAR END AS consent_to_biorepository,
       CASE blood_code WHEN 0 THEN 'No' WHEN 1 THEN 'Yes'
                       ELSE blood_code::VARCHAR END AS consent_to_blood,
       most_recent_blood,
       CASE WHEN doctor_code BETWEEN 1 AND 4 THEN 'Doctor' || doctor_code
            ELSE doctor_code::VARCHAR END AS medical_oncologist,
       consented_by,
       replace(sheet, ' ', '') AS clinic
FROM {{consent_codes}} AS entry
LEFT JOIN {{build_id_key}} AS patient ON patient.pid = entry.pid
WHERE entry.pid IS NOT NULL AND sheet IN ('Clinic A', 'Clinic B', 'Clinic C') AND NOT has_bad_code
