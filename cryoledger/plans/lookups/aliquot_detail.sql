SELECT request_id,
       dense_rank() OVER (PARTITION BY request_id ORDER BY pid, collection_date NULLS LAST)
           AS sort_rank,
       aliquot.*
FROM {{build_aliquots}} AS aliquot JOIN {{requested_patients}} AS wanted USING (pid)
