WITH stacked AS (
    SELECT file_id, record_no,
           unnest((SELECT list(DISTINCT header) FROM {{csv_headers}}
                   WHERE regexp_full_match(file_name, 'mets_[prbt]\.csv'))) AS header
    FROM {{csv_records}}
    WHERE record_no > 0 AND regexp_full_match(file_name, 'mets_[prbt]\.csv')
)
SELECT file_id, record_no, header, cell
FROM stacked LEFT JOIN {{scan_csv_cells}} AS cells USING (file_id, record_no, header)
