WITH RECURSIVE contacts AS (
    SELECT id, nullif(masterrecordid, '') AS master FROM ({{newest_contacts}})
), trail AS (
    SELECT id, master AS reached, [id] AS visited FROM contacts WHERE master IS NOT NULL
    UNION ALL
    SELECT t.id, c.master, list_append(t.visited, c.id)
    FROM trail t JOIN contacts c ON c.id = t.reached
    WHERE c.master IS NOT NULL AND NOT list_contains(t.visited, c.id)
), ends AS (
    SELECT id, arg_max(reached, len(visited)) AS reached, max(len(visited)) AS steps
    FROM trail GROUP BY id
)
SELECT e.id,
    CASE WHEN c.id IS NULL THEN 'missing' WHEN c.master IS NULL THEN 'resolved'
        ELSE 'loop' END AS outcome,
    CASE outcome WHEN 'resolved' THEN c.id END AS survivor_id,
    CASE outcome WHEN 'resolved' THEN steps::INT END AS hops
FROM ends e LEFT JOIN contacts c ON c.id = e.reached
