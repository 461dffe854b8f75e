WITH last_tries AS (
    SELECT *, (count(*) OVER (PARTITION BY update_id))::INT AS tries
    FROM (SELECT DISTINCT update_id, row_cre_dt, response_status FROM response_log)
    QUALIFY row_number() OVER (
        PARTITION BY update_id ORDER BY row_cre_dt DESC, response_status DESC NULLS LAST) = 1
)
SELECT update_id, contactid, tries, response_status AS last_status, t.row_cre_dt AS last_try_at,
    CASE WHEN tries < 3 THEN 'requeue' ELSE 'exhausted' END AS next_step
FROM update_queue JOIN last_tries t USING (update_id)
WHERE response_status IS NULL OR response_status IN (401, 429, 500, 502, 503, 504)
