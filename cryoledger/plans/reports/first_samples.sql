SELECT pid, proc_type, cancer_type, collection_date
FROM {{samples}}
QUALIFY row_number() OVER (PARTITION BY pid, proc_type ORDER BY cancer_type, collection_date) = 1
