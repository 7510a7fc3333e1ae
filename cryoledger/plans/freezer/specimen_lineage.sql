WITH RECURSIVE parents AS (
    SELECT specimen_id, min(comment_text[12:]) AS parent_id
    FROM box_slots
    WHERE specimen_id IS NOT NULL AND comment_text LIKE 'Split from _%'
    GROUP BY specimen_id
),
rooted(specimen_id, root_id, generations) AS (
    SELECT specimen_id, parent_id, 1 FROM parents
    WHERE parent_id NOT IN (SELECT specimen_id FROM parents)
    UNION ALL
    SELECT parents.specimen_id, root_id, generations + 1
    FROM rooted JOIN parents ON parent_id = rooted.specimen_id
)
SELECT specimen_id, parent_id, root_id, generations, root_id IS NULL AS in_loop
FROM parents LEFT JOIN rooted USING (specimen_id)
