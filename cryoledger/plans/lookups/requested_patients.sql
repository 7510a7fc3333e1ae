-- The distinct patients of each request.
SELECT * FROM (
    SELECT request_id, pid FROM lookup_requests WHERE id_kind = 'PID'
    UNION SELECT request_id, pid FROM {{resolve_by_mrn}}
    UNION SELECT request_id, pid FROM {{resolve_by_names}}
)
WHERE pid IS NOT NULL
