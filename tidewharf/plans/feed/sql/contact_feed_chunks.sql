WITH chunks AS (
    SELECT 1::BIGINT AS load_nbr, place // 200 + 1 AS chunk_nbr, count(*)::INT AS record_count,
        '[' || string_agg({{contact_payload}}, ',' ORDER BY place) || ']' AS request_json,
        200 AS response_status, 'OK' AS response_json
    FROM ({{pending_updates}})
    GROUP BY chunk_nbr
)
FROM chunks
UNION ALL
SELECT nbr, 0, 0, '[]', 204, 'No records to update'
FROM (VALUES (1), (2)) loads(nbr)
WHERE nbr NOT IN (SELECT load_nbr FROM chunks)
