-- Every cell of the export files, converted to its declared type where that is possible.
SELECT *,
       cell IS NOT NULL AND field_type IS NOT NULL AND long_value IS NULL AND double_value IS NULL
       AND bool_value IS NULL AND time_value IS NULL AND text_value IS NULL AS is_bad
FROM (
    SELECT headers.*, record_no, cell,
           CASE WHEN field_type = 'bigint' THEN {{whole_number cell}} END AS long_value,
           CASE WHEN field_type = 'double'
                 AND regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(cell AS DOUBLE) END AS double_value,
           CASE WHEN field_type = 'boolean'
                 AND lower(trim(cell, ' ')) IN ('1', '0', 'true', 'false')
                THEN lower(trim(cell, ' ')) IN ('1', 'true') END AS bool_value,
           CASE WHEN field_type = 'timestamp_ntz' THEN {{typed_timestamp cell}} END AS time_value,
           CASE WHEN field_type = 'string' THEN cell END AS text_value
    FROM {{export_headers}} AS headers
    JOIN {{scan_csv_cells}} AS cells ON cells.file_id = headers.file_id AND header = field_name
)
