WITH cells AS (
    SELECT site_id, file_name[8] AS registry, file_id, record_no, header, cell,
           max(cell) FILTER (header = 'PID') OVER (PARTITION BY file_id, record_no) AS pid_text
    FROM {{scan_csv_cells}} AS scanned JOIN csv_files USING (file_id)
    WHERE regexp_full_match(file_name, 'id_key_[prbt]\.csv')
)
SELECT site_id, registry, {{whole_number pid_text}} AS pid, file_id, record_no, header, cell
FROM cells
WHERE (pid_text IS NULL OR pid IS NOT NULL)
  AND header NOT IN ('PID', 'MRN', 'FirstName', 'LastName')
