SELECT *,
       row_number() OVER (PARTITION BY cancer_type, proc_type ORDER BY collection_date, pid)
           AS running_count
FROM {{samples}}
WHERE cancer_type <> 'Control'
