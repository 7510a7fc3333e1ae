WITH members AS (
    SELECT pid, date_trunc('quarter', min(initial_visit))::DATE AS cohort_start
    FROM {{accruals}} GROUP BY pid
),
followed AS (
    SELECT *,
           unnest(generate_series(0, date_diff('quarter', cohort_start, DATE '2024-04-01')))
               ::INTEGER AS quarters_since
    FROM members
),
gave AS (
    SELECT DISTINCT pid, date_trunc('quarter', collection_date)::DATE AS given_in
    FROM {{build_draws}}
)
SELECT cohort_start, quarters_since, count(*) AS cohort_size, count(given_in) AS donors,
       donors / cohort_size AS donor_share
FROM followed
LEFT JOIN gave ON gave.pid = followed.pid
              AND given_in = cohort_start + to_months(3 * quarters_since)
GROUP BY cohort_start, quarters_since
