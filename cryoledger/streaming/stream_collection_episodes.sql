WITH draw_days AS (
    SELECT pid, collection_date::DATE AS drawn_on, count(*) AS draws, sum(volume_drawn) AS volume,
           drawn_on - lag(drawn_on) OVER (PARTITION BY pid ORDER BY drawn_on) AS rest
    FROM {{build_draws}}
    WHERE pid IS NOT NULL
    GROUP BY pid, drawn_on
)
SELECT pid, min(drawn_on) AS first_day, max(drawn_on) AS last_day, sum(draws)::BIGINT AS draws,
       sum(volume) AS volume_drawn
FROM (SELECT *, count(*) FILTER (rest > 56) OVER (PARTITION BY pid ORDER BY drawn_on) AS episode
      FROM draw_days)
GROUP BY pid, episode
