SELECT mrn, mrn_number, mrn_number::VARCHAR AS mrn_text,
       nullif(count(mrn_number) OVER (PARTITION BY mrn_number), 0) AS spellings
FROM (SELECT DISTINCT mrn, {{whole_number mrn}} AS mrn_number FROM {{build_id_key}})
WHERE mrn IS NOT NULL
