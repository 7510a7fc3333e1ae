WITH records AS (
    SELECT site_id, file_name[7] AS registry,
           max(cell) FILTER (header = 'PID') AS pid_text,
           max(cell) FILTER (header = 'VID') AS vid,
           max(cell) FILTER (header = 'SpID') AS sp_id,
           max(cell) FILTER (header = 'CollectionDate') AS collection_date,
           max(cell) FILTER (header = 'ProcType') AS proc_type,
           max(cell) FILTER (header = 'EnteredAt') AS entered
    FROM {{scan_csv_cells}} AS cells JOIN csv_files USING (file_id)
    WHERE regexp_full_match(file_name, 'draws_[prbt]\.csv')
    GROUP BY file_id, record_no, site_id, file_name
)
SELECT site_id, registry, {{whole_number pid_text}} AS pid, vid, sp_id, collection_date, proc_type,
       {{typed_timestamp entered}} AS entered_at
FROM records
WHERE pid_text IS NULL OR pid IS NOT NULL
