-- The winning record of every specimen.
SELECT sp_id, pid, registry, vid, collection_date, proc_type, entered_at
FROM blood_draws
WHERE sp_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sp_id
    ORDER BY entered_at DESC NULLS LAST, collection_date DESC NULLS LAST,
             proc_type DESC NULLS LAST, pid DESC NULLS LAST, vid DESC NULLS LAST, registry DESC
) = 1
