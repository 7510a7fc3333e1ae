SELECT pid,
       count(*) FILTER (source = 'registry') AS registry_rows,
       count(*) FILTER (source = 'consent') AS consent_rows,
       count(*) FILTER (source = 'draws') AS draw_rows,
       count(*) FILTER (source = 'slots') AS slot_rows,
       count(*) FILTER (source = 'mets') AS mets_rows
FROM (
    SELECT pid, 'registry' AS source FROM registry_patients
    UNION ALL SELECT pid, 'consent' FROM consent_log
    UNION ALL SELECT pid, 'draws' FROM blood_draws
    UNION ALL SELECT pid, 'slots' FROM box_slots
    UNION ALL SELECT pid, 'mets' FROM mets_findings
)
WHERE pid IS NOT NULL
GROUP BY pid
HAVING registry_rows = 0 OR consent_rows = 0
