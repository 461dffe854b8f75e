WITH refused AS (
    SELECT update_id, row_cre_dt,
        row_cre_dt > lag(row_cre_dt) OVER (ORDER BY row_cre_dt) + INTERVAL 10 MINUTE AS starts
    FROM (SELECT DISTINCT * FROM response_log WHERE response_status = 401)
)
SELECT min(row_cre_dt) AS started_at, max(row_cre_dt) AS ended_at, count(*) AS responses,
    count(DISTINCT update_id) AS updates_hit
FROM (SELECT *, count(*) FILTER (starts) OVER (ORDER BY row_cre_dt) AS outage FROM refused)
GROUP BY outage
