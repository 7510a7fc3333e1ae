SELECT pid, processing_type, count(*) AS available_count, count(DISTINCT specimen_id) AS specimens,
       count(DISTINCT box) AS boxes, sum(usable_ml) AS volume_ml
FROM {{available_aliquots}}
WHERE processing_type IS NOT NULL
GROUP BY ALL
