SELECT update_id, contactid, row_cre_dt, committed_at::DATE + 1 AS first_run,
    coalesce(max(row_cre_dt) OVER (
        ORDER BY committed_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), TIMESTAMP '1990-01-01') AS mark_before
FROM update_queue
QUALIFY row_cre_dt <= mark_before
