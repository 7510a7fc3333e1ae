SELECT DISTINCT pid, collection_date, proc_type, volume_drawn
FROM {{build_draws}}
WHERE pid IS NOT NULL AND proc_type IS NOT NULL
