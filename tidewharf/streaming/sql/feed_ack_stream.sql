SELECT q.update_id, q.row_cre_dt AS queued_at, min(r.row_cre_dt) AS answered_at,
    answered_at IS NULL AS overdue
FROM update_queue q
LEFT JOIN response_log r ON r.update_id = q.update_id AND r.response_status = 200
    AND r.row_cre_dt BETWEEN q.row_cre_dt AND q.row_cre_dt + INTERVAL 24 HOUR
GROUP BY q.update_id, q.row_cre_dt
