-- The tubes still in the freezer, with their slot and volume where those make sense.
SELECT *,
       CASE WHEN {{whole_number box_position}} BETWEEN 1 AND 81
            THEN {{whole_number box_position}} END::INTEGER AS slot,
       CASE WHEN isfinite(volume_ml) AND volume_ml > 0 THEN volume_ml END AS usable_ml
FROM box_slots
WHERE pid IS NOT NULL AND coalesce(availability_note, '') NOT LIKE '%Not Available%'
