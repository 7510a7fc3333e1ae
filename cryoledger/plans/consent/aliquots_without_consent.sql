WITH periods AS (FROM {{consent_history}})
SELECT box, box_position, pid, specimen_id, consent, valid_from AS consent_since,
       CASE WHEN consent IS NULL THEN 'no_record'
            WHEN pid IN (SELECT pid FROM periods WHERE consent = 'Yes') THEN 'withdrawn'
            ELSE 'never_consented' END AS reason
FROM {{available_aliquots}} AS tube
LEFT JOIN (FROM periods WHERE valid_to IS NULL) AS latest USING (pid)
WHERE consent IS DISTINCT FROM 'Yes'
