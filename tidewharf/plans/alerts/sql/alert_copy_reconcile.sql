SELECT src_uniq_cd, count(*) FILTER (store = 'monitoring') AS monitoring_rows,
    count(*) FILTER (store = 'downstream') AS downstream_rows,
    CASE WHEN greatest(monitoring_rows, downstream_rows) > 1 THEN 'duplicated'
        WHEN downstream_rows = 0 THEN 'not_copied'
        WHEN monitoring_rows = 0 THEN 'downstream_only'
        WHEN count(DISTINCT alert_id) > 1 THEN 'other_id'
        ELSE 'in_step' END AS copy_state,
    min(row_cre_dt) AS first_created
FROM stored_alerts
WHERE store IN ('monitoring', 'downstream') AND src_uniq_cd IS NOT NULL
GROUP BY src_uniq_cd
