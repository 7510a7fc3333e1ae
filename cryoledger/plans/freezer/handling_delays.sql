-- Each handling of a specimen with its delay in minutes.
SELECT *,
       (date_diff('second', try_cast(draw_time AS TIME), try_cast(freeze_time AS TIME)) + 86400)
           % 86400 / 60 AS delay
FROM (
    SELECT DISTINCT pid, specimen_id, processing_type, processor, draw_time, freeze_time
    FROM box_slots
)
WHERE COLUMNS(*) IS NOT NULL
  AND regexp_full_match(draw_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
  AND regexp_full_match(freeze_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
