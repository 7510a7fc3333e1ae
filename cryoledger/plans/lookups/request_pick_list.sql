WITH tubes AS (
    SELECT pid, box, box_position, min(collection_date) AS collection_date,
           row_number() OVER (
               PARTITION BY pid ORDER BY min(collection_date) NULLS LAST, box, box_position) AS turn
    FROM {{available_aliquots}}
    WHERE processing_type = 'Plasma' AND box_position IS NOT NULL
    GROUP BY pid, box, box_position
),
waiting AS (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY request_id) AS turn
    FROM {{requested_patients}}
)
SELECT request_id, pid, box, box_position, collection_date
FROM waiting LEFT JOIN tubes USING (pid, turn)
