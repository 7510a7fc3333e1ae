-- The cumulative daily count of the rows of a table named counted.
WITH daily AS (
    SELECT cancer_type, proc_type, collection_date::DATE AS collection_day, count(*) AS added
    FROM counted GROUP BY ALL
),
points AS (
    SELECT *, unnest((SELECT list(DISTINCT collection_day) FROM daily)) AS collection_day
    FROM (SELECT DISTINCT cancer_type, proc_type FROM daily WHERE cancer_type <> 'Control')
)
SELECT cancer_type, proc_type, collection_day,
       sum(coalesce(added, 0)) OVER (PARTITION BY cancer_type, proc_type ORDER BY collection_day)
           ::BIGINT AS so_far
FROM points LEFT JOIN daily USING (cancer_type, proc_type, collection_day)
