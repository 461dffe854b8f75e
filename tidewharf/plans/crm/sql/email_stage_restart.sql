WITH staged AS (
    SELECT contactid, (row_number() OVER (ORDER BY contactid) + 2499) // 2500 AS batch_id
    FROM ({{contact_matches}})
    WHERE coalesce(mkt_email, '') <> coalesce(mkt_email__c, '')
)
SELECT batch_id, count(*) AS row_count,
    min(contactid) AS first_contactid, max(contactid) AS last_contactid,
    CASE sign(batch_id - (SELECT ceil(max(batch_id) / 2) FROM staged))
        WHEN -1 THEN 'C' WHEN 0 THEN 'E' ELSE 'N' END AS flag_after_stop,
    'C' AS final_flag, count(*) AS queued_rows
FROM staged
GROUP BY batch_id
