WITH patients AS (FROM {{build_id_key}} WHERE pid IS NOT NULL),
lines AS (
    SELECT request_id, id_kind, unnest(string_split(id_text, chr(10))) AS line
    FROM lookup_requests WHERE id_kind = 'Names'
)
SELECT request_id, id_kind, pid::VARCHAR AS id_text
FROM lookup_requests ANTI JOIN patients USING (pid) ANTI JOIN box_slots USING (pid)
WHERE id_kind = 'PID' AND pid IS NOT NULL
UNION
SELECT request_id, id_kind, id_text
FROM lookup_requests ANTI JOIN patients ON mrn = id_text
WHERE id_kind = 'MRN' AND id_text <> ''
UNION
SELECT request_id, id_kind, line
FROM lines
ANTI JOIN patients ON first_name = split_part(line, ' ', 1)
                  AND last_name = line[length(split_part(line, ' ', 1)) + 2:]
WHERE line <> ''
