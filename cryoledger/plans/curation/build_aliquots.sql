SELECT tube.pid, mrn, first_name, last_name, specimen_id, disease_db, collection_date,
       processing_type, CASE WHEN NOT isnan(volume_ml) THEN volume_ml END AS volume_ml,
       draw_time, freeze_time, box_position, box, processor, comment_text, availability_note
FROM box_slots AS tube
LEFT JOIN {{build_id_key}} AS patient ON patient.pid = tube.pid
WHERE tube.pid IS NOT NULL
