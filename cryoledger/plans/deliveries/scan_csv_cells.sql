SELECT file_id, record_no, header,
       CASE WHEN fields[place] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', '#N/A')
            THEN fields[place] END AS cell
FROM {{csv_records}} AS records
JOIN {{csv_headers}} AS headers USING (file_id)
WHERE record_no > 0
