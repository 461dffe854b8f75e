-- The exact latencies that feed_latency_quantiles estimates from.
SELECT queued_at::DATE AS queue_date, list(latency ORDER BY latency) AS latencies
FROM (
    SELECT q.row_cre_dt AS queued_at,
        min(epoch_us(r.row_cre_dt) - epoch_us(q.row_cre_dt)) / 1e6 AS latency
    FROM update_queue q JOIN response_log r USING (update_id)
    WHERE response_status = 200 AND r.row_cre_dt >= q.row_cre_dt
    GROUP BY update_id, queued_at
)
GROUP BY queue_date
