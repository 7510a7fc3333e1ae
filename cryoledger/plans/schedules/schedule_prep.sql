SELECT schedule_id, line_no, first_name, last_name, pid, mrn, cancer_type,
       CASE WHEN pid IS NULL THEN 'NotFoundInCRT' ELSE consent_to_biorepository END
           AS consent_to_biorepository,
       consent_to_blood, last_collection_date, volume_drawn_8wk,
       whole_blood, plasma, serum, pax, pbmc
FROM {{parse_schedule_names}} AS line
LEFT JOIN {{build_tracking}} AS tracking USING (first_name, last_name)
LEFT JOIN {{patient_draw_summary}} AS given USING (pid)
