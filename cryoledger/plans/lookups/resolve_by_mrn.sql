SELECT request_id, mrn, pid
FROM (SELECT DISTINCT request_id, id_text AS mrn FROM lookup_requests WHERE id_kind = 'MRN')
     AS asked
JOIN {{build_id_key}} AS patient USING (mrn)
