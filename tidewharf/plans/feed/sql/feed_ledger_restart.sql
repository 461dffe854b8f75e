WITH runs(load_nbr, run_time) AS (
    VALUES (1, TIMESTAMP '2025-10-01'), (2, TIMESTAMP '2025-11-01'),
        (3, TIMESTAMP '2025-12-01'), (4, TIMESTAMP '2026-01-01')
), ends AS (
    SELECT *, coalesce(
        (SELECT max(row_cre_dt) FROM update_queue WHERE committed_at < run_time), run_time
    ) AS delta_end
    FROM runs
), loads AS (
    SELECT *, coalesce(
        max(delta_end) OVER (ORDER BY load_nbr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        TIMESTAMP '1990-01-01'
    ) AS delta_start
    FROM ends
)
SELECT load_nbr::BIGINT AS load_nbr, delta_start, delta_end, 1 AS load_status, (
    SELECT count(*) FROM update_queue
    WHERE committed_at < run_time AND row_cre_dt > delta_start AND row_cre_dt <= delta_end
) AS sent_rows
FROM loads
