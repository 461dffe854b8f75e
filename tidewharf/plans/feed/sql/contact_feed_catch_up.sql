WITH first_load AS (
    SELECT coalesce(max(row_cre_dt), TIMESTAMP '2025-12-01') AS mark
    FROM update_queue WHERE committed_at < TIMESTAMP '2025-12-01'
)
SELECT update_id, {{contact_payload}} AS request_json, {{contact_answer}} AS response_status
FROM update_queue
WHERE row_cre_dt <= (SELECT mark FROM first_load)
    AND (committed_at >= TIMESTAMP '2025-12-01' OR row_cre_dt <= TIMESTAMP '1990-01-01')
