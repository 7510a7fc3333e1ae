WITH counted AS (FROM {{samples}})
SELECT cancer_type, proc_type, collection_day, so_far AS cumulative_samples FROM {{daily_curves}}
