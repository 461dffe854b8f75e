WITH states AS (
    SELECT snap_cre_dt AS day, src_uniq_cd,
        count(*) FILTER (exclusion_flag = 'Y') > 0 AS is_excluded
    FROM stored_alerts
    WHERE store = 'snapshot' AND snap_cre_dt IS NOT NULL AND src_uniq_cd IS NOT NULL
    GROUP BY ALL
), dates AS (
    SELECT day AS snap_cre_dt, lag(day) OVER (ORDER BY day) AS previous_dt
    FROM (SELECT DISTINCT day FROM states)
    QUALIFY previous_dt IS NOT NULL
)
SELECT snap_cre_dt, src_uniq_cd, previous_dt,
    CASE WHEN past.day IS NULL THEN 'added' WHEN present.day IS NULL THEN 'removed'
        WHEN present.is_excluded THEN 'excluded' ELSE 'included' END AS change_kind
FROM (FROM states JOIN dates ON day = snap_cre_dt) present
FULL JOIN (FROM states JOIN dates ON day = previous_dt) past
    USING (snap_cre_dt, src_uniq_cd, previous_dt)
WHERE present.is_excluded IS DISTINCT FROM past.is_excluded
