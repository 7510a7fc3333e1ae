WITH counted AS (FROM {{first_samples}})
SELECT cancer_type, proc_type, collection_day, so_far AS cumulative_patients FROM {{daily_curves}}
