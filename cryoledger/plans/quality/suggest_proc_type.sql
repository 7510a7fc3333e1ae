WITH known(kind) AS (VALUES ('Plasma'), ('Serum'), ('Whole Blood (for DNA)'), ('PAX'), ('PBMC')),
strange AS (FROM {{build_draws}} WHERE proc_type NOT IN (FROM known)),
tally AS (
    SELECT proc_type, kind, count(DISTINCT sp_id) AS ballots
    FROM strange
    JOIN (SELECT specimen_id AS sp_id, {{standard_type processing_type}} AS kind FROM box_slots)
         AS boxed USING (sp_id)
    WHERE kind IN (FROM known)
    GROUP BY ALL
)
SELECT proc_type, draw_rows, first(kind ORDER BY ballots DESC, kind) AS suggested_type,
       coalesce(max(ballots), 0) AS votes, coalesce(sum(ballots), 0)::BIGINT AS all_votes
FROM (SELECT proc_type, count(*) AS draw_rows FROM strange GROUP BY proc_type) AS counted
LEFT JOIN tally USING (proc_type)
GROUP BY ALL
