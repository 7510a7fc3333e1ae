SELECT grouping(disease_db, processing_type, collection_year)::INTEGER AS totalled,
       disease_db, processing_type, collection_year,
       count(*) AS aliquots, count(DISTINCT pid) AS patients,
       count(*) FILTER (available) AS available_count,
       sum(volume_ml) FILTER (available AND isfinite(volume_ml) AND volume_ml > 0) AS available_ml
FROM (
    SELECT *, year(collection_date)::INTEGER AS collection_year,
           coalesce(availability_note, '') NOT LIKE '%Not Available%' AS available
    FROM box_slots WHERE pid IS NOT NULL
)
GROUP BY CUBE (disease_db, processing_type, collection_year)
HAVING aliquots > 0
