WITH enrolled AS (
    SELECT pid, cancer_type, min(initial_visit)::DATE AS entry_day
    FROM {{accruals}} WHERE cancer_type <> 'Control' GROUP BY ALL
),
followed AS (
    SELECT cancer_type, finding,
           (coalesce(finding, DATE '2024-07-01') - entry_day)::INTEGER AS follow_up_days
    FROM (
        SELECT *, (SELECT min(found_on) FROM mets_findings
                   WHERE mets_findings.pid = enrolled.pid AND found_on <= DATE '2024-07-01')
                  AS finding
        FROM enrolled
    )
    WHERE entry_day <= DATE '2024-07-01' AND (finding IS NULL OR finding > entry_day)
),
lengths AS (
    SELECT cancer_type, follow_up_days,
           (SELECT count(*) FROM followed AS others
            WHERE others.cancer_type = own.cancer_type
              AND others.follow_up_days >= own.follow_up_days) AS at_risk,
           count(finding) AS events, count(*) - count(finding) AS censored
    FROM followed AS own GROUP BY cancer_type, follow_up_days
)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY cancer_type ORDER BY follow_up_days)
          AS free_share
FROM lengths
