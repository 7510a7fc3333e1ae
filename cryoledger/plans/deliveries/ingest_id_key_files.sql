WITH records AS (
    SELECT site_id, file_name[8] AS registry,
           max(cell) FILTER (header = 'PID') AS pid_text,
           max(cell) FILTER (header = 'MRN') AS mrn,
           max(cell) FILTER (header = 'FirstName') AS first_name,
           max(cell) FILTER (header = 'LastName') AS last_name,
           max(cell) FILTER (header = 'BirthDate') AS born,
           max(cell) FILTER (header = 'Sex') AS sex
    FROM {{scan_csv_cells}} AS cells JOIN csv_files USING (file_id)
    WHERE regexp_full_match(file_name, 'id_key_[prbt]\.csv')
    GROUP BY file_id, record_no, site_id, file_name
)
SELECT site_id, registry, {{whole_number pid_text}} AS pid, mrn, first_name, last_name,
       {{typed_timestamp born}}::DATE AS birth_date, sex
FROM records
WHERE pid_text IS NULL OR pid IS NOT NULL
