WITH RECURSIVE draw_days AS (
    SELECT DISTINCT pid, collection_date::DATE AS drawn_on
    FROM {{build_draws}} WHERE pid IS NOT NULL
),
chosen(pid, point_no, collection_day, days_since_previous) AS (
    SELECT pid, 1, min(drawn_on), NULL::INTEGER FROM draw_days GROUP BY pid
    UNION ALL
    SELECT pid, point_no + 1, min(drawn_on), (min(drawn_on) - collection_day)::INTEGER
    FROM chosen JOIN draw_days USING (pid)
    WHERE drawn_on >= collection_day + 56
    GROUP BY pid, point_no, collection_day
)
SELECT * FROM chosen
