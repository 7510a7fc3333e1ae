WITH RECURSIVE numbers AS (
    SELECT DISTINCT pid, {{whole_number mrn}} AS number FROM {{build_id_key}} WHERE pid IS NOT NULL
),
links AS (
    SELECT DISTINCT one.pid, other.pid AS other_pid
    FROM numbers AS one JOIN numbers AS other USING (number)
    WHERE number > 0
),
reach(pid, reached) AS (
    SELECT pid, pid FROM numbers
    UNION
    SELECT reach.pid, other_pid FROM reach JOIN links ON links.pid = reached
)
SELECT pid, min(reached) AS person_id, count(DISTINCT reached) AS cluster_size
FROM reach
GROUP BY pid
