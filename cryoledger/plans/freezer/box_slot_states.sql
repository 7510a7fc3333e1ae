-- All 81 slots of every box, and whether each is taken.
SELECT box, slot, tubes IS NOT NULL AS taken
FROM (SELECT box, unnest(generate_series(1, 81))::INTEGER AS slot
      FROM (SELECT DISTINCT box FROM box_slots)) AS slots
LEFT JOIN (SELECT box, slot, count(*) AS tubes FROM {{available_aliquots}} GROUP BY ALL) AS filled
     USING (box, slot)
