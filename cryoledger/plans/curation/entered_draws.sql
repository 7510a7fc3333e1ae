-- The cleaned draws, each with the time at which it was keyed in.
SELECT pid, vid, sp_id, collected AS collection_date, standard_type AS proc_type,
       CASE standard_type WHEN 'Plasma' THEN 10 WHEN 'Serum' THEN 6
                          WHEN 'Whole Blood (for DNA)' THEN 0 WHEN 'PAX' THEN 2.5
                          WHEN 'PBMC' THEN 42 END::DOUBLE AS volume_drawn,
       entered_at
FROM (
    SELECT *,
           {{typed_timestamp collection_date}} AS collected,
           {{standard_type proc_type}} AS standard_type
    FROM blood_draws
)
WHERE collected IS NOT NULL
