-- Every distinct draw under each of its patient's cancer types.
SELECT DISTINCT cancer_type, proc_type, collection_date, pid
FROM {{build_draws}} AS draw JOIN {{build_tracking}} AS tracking USING (pid)
WHERE cancer_type IS NOT NULL AND proc_type IS NOT NULL
