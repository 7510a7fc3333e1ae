-- The headers of every CSV file, each at its first position, counting from 1.
SELECT file_id, site_id, file_name,
       CASE WHEN written = '' THEN 'Unnamed: ' || (place - 1) ELSE written END AS header,
       min(place) AS place
FROM (SELECT *, unnest(fields) AS written, generate_subscripts(fields, 1) AS place
      FROM {{csv_records}} WHERE record_no = 0)
GROUP BY 1, 2, 3, 4
