-- Every line of the requests' pasted names, split at its first space.
SELECT request_id, split_part(line, ' ', 1) AS first_name,
       CASE WHEN contains(line, ' ') THEN line[strpos(line, ' ') + 1:] ELSE '' END AS last_name
FROM (SELECT request_id, unnest(string_split(id_text, chr(10))) AS line
      FROM lookup_requests WHERE id_kind = 'Names')
