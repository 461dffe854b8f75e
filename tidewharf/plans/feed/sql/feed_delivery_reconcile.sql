WITH logged AS (
    SELECT update_id, row_cre_dt AS answered_at, {{is_acknowledgement}} AS acknowledged
    FROM (SELECT DISTINCT * FROM response_log WHERE update_id IS NOT NULL)
)
SELECT update_id, contactid, count(answered_at) AS responses,
    count(*) FILTER (acknowledged) AS acknowledgements,
    min(answered_at) FILTER (acknowledged) AS first_ack_at,
    CASE WHEN count(committed_at) = 0 THEN 'unknown_update'
        WHEN responses = 0 THEN 'never_sent'
        WHEN acknowledgements = 0 THEN 'unacknowledged'
        WHEN acknowledgements = 1 THEN 'delivered'
        ELSE 'delivered_again' END AS delivery_state
FROM update_queue FULL JOIN logged USING (update_id)
GROUP BY update_id, contactid
