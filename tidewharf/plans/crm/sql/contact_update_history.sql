WITH states AS (
    SELECT contactid, update_id, row_cre_dt,
        [coalesce(v, '') FOR v IN [accountid, {{contact_fields}}]] AS state
    FROM update_queue WHERE contactid IS NOT NULL
), flagged AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY contactid ORDER BY row_cre_dt, update_id) AS starts
    FROM states
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (
        PARTITION BY contactid ORDER BY row_cre_dt, update_id))::INT AS version_nbr
    FROM flagged
)
SELECT contactid, version_nbr, min(update_id) FILTER (starts) AS update_id,
    min(row_cre_dt) AS valid_from,
    lead(min(row_cre_dt)) OVER (PARTITION BY contactid ORDER BY version_nbr) AS valid_to,
    count(*) AS queued_rows
FROM numbered
GROUP BY contactid, version_nbr
