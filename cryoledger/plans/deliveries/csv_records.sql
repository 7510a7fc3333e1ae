-- Every record of every CSV file as a list of fields; the header is record 0.
WITH files AS (
    SELECT file_id, site_id, file_name,
           list_filter(
               list_transform(
                   regexp_extract_all(
                       regexp_replace(file_text, '^\x{FEFF}', ''), '("[^"]*"|[^"\n])+\n?'),
                   lambda line: regexp_replace(line, '\r?\n$', '')),
               lambda line: line <> '') AS lines
    FROM csv_files
)
SELECT file_id, site_id, file_name, line_no - 1 AS record_no,
       list_transform(
           regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
           lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                              ELSE field END) AS fields
FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM files)
