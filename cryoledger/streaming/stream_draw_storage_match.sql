SELECT draw.pid, sp_id, draw.collection_date AS drawn_at, box, box_position
FROM {{build_draws}} AS draw
JOIN box_slots AS tube ON tube.pid = draw.pid AND specimen_id = sp_id
WHERE tube.collection_date BETWEEN draw.collection_date - INTERVAL 48 HOURS
                               AND draw.collection_date + INTERVAL 48 HOURS
