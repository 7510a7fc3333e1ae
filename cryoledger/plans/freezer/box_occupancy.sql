WITH slots AS (FROM {{box_slot_states}}),
longest_runs AS (
    SELECT box, count(*)::INTEGER AS run_length, min(slot) AS run_start
    FROM (SELECT *, slot - row_number() OVER (PARTITION BY box ORDER BY slot) AS run
          FROM slots WHERE NOT taken)
    GROUP BY box, run
    QUALIFY row_number() OVER (PARTITION BY box ORDER BY run_length DESC, run_start) = 1
),
strays AS (
    SELECT box, count(*) AS tubes FROM {{available_aliquots}} WHERE slot IS NULL GROUP BY box
)
SELECT box, (count(*) FILTER (taken))::INTEGER AS taken_slots,
       (count(*) FILTER (NOT taken))::INTEGER AS free_slots, coalesce(tubes, 0) AS unplaced,
       coalesce(run_length, 0) AS longest_free_run, run_start
FROM slots LEFT JOIN longest_runs USING (box) LEFT JOIN strays USING (box)
GROUP BY ALL
