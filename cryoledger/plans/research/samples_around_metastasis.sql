WITH tubes AS (
    SELECT pid, processing_type, first_found_on, specimen_id, collection_date::DATE AS taken_on
    FROM {{available_aliquots}} AS tube
    JOIN (SELECT pid, min(found_on) AS first_found_on FROM mets_findings GROUP BY pid) AS findings
         USING (pid)
)
SELECT pid, processing_type, first_found_on,
       max(taken_on) FILTER (taken_on < first_found_on) AS before_day,
       first(specimen_id ORDER BY taken_on DESC, specimen_id) FILTER (taken_on < first_found_on)
           AS before_specimen,
       min(taken_on) FILTER (taken_on >= first_found_on) AS after_day,
       first(specimen_id ORDER BY taken_on, specimen_id) FILTER (taken_on >= first_found_on)
           AS after_specimen
FROM tubes
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
