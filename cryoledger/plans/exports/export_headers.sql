-- The headers of the export files, with what their dictionaries declare for them.
SELECT site_id, file_id, file_name[8] AS export_name, header AS field_name, field_type, declarations
FROM {{csv_headers}} AS headers
LEFT JOIN {{export_schemas}} AS declared
       ON declared.export_name = file_name[8] AND declared.field_name = header
WHERE regexp_full_match(file_name, 'export_[pdvs]\.csv')
