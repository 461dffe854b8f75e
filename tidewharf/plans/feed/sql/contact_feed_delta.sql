WITH first_load AS (
    SELECT coalesce(max(row_cre_dt), TIMESTAMP '2025-12-01') AS mark
    FROM update_queue WHERE committed_at < TIMESTAMP '2025-12-01'
)
SELECT update_id,
    CASE WHEN committed_at < TIMESTAMP '2025-12-01' THEN 1 ELSE 2 END::BIGINT AS load_nbr,
    {{contact_payload}} AS request_json, {{contact_answer}} AS response_status
FROM ({{pending_updates}})
WHERE load_nbr = 1 OR row_cre_dt > (SELECT mark FROM first_load)
