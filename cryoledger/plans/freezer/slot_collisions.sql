SELECT box, slot, count(*) AS claims, count(DISTINCT pid) AS patients
FROM (SELECT DISTINCT box, slot, pid, specimen_id FROM {{available_aliquots}})
WHERE slot IS NOT NULL
GROUP BY ALL
HAVING claims > 1
