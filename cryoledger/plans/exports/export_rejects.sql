SELECT site_id, file_id, export_name, 0::BIGINT AS record_no, field_name,
       CASE WHEN declarations IS NULL THEN 'undeclared_field' ELSE 'unknown_type' END AS reason,
       NULL::VARCHAR AS cell
FROM {{export_headers}}
WHERE field_type IS NULL
UNION ALL
SELECT site_id, file_id, export_name, record_no, field_name, 'bad_value', cell
FROM {{converted_export_cells}}
WHERE is_bad
