SELECT export_name, file_id, record_no, field_name,
       long_value, double_value, bool_value, time_value, text_value
FROM {{converted_export_cells}}
QUALIFY NOT bool_or(is_bad OR field_type IS NULL) OVER (PARTITION BY file_id, record_no)
