SELECT request_id, pid, mrn, first_name, last_name, specimen_id, collection_date, processing_type,
       count(*) AS aliquot_count,
       count(*) FILTER (coalesce(availability_note, '') NOT LIKE '%Not Available%')
           AS available_count
FROM {{aliquot_detail}}
WHERE mrn IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND specimen_id IS NOT NULL AND collection_date IS NOT NULL AND processing_type IS NOT NULL
GROUP BY ALL
