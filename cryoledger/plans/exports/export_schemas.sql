SELECT export_name, field_name, dtype,
       CASE WHEN dtype IN ('int', 'int64') THEN 'bigint'
            WHEN dtype IN ('float', 'float64') THEN 'double'
            WHEN dtype = 'bool' THEN 'boolean'
            WHEN dtype = 'datetime64[ns]' THEN 'timestamp_ntz'
            WHEN dtype IN ('object', 'str', 'category') THEN 'string' END AS field_type,
       count(*) OVER (PARTITION BY export_name, field_name) AS declarations
FROM export_dictionary
WHERE field_name IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY export_name, field_name)
