SELECT schedule_id, line_no, split_part(line, ' ', 1) AS first_name,
       CASE WHEN contains(line, ' ') THEN line[strpos(line, ' ') + 1:] ELSE '' END AS last_name
FROM (
    SELECT schedule_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT schedule_id, string_split(names_raw, chr(10)) AS lines FROM schedules)
)
