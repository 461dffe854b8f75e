SELECT stg_id, (stg_id + 4999) // 5000 AS batch_id, 'C' AS process_flag,
    accountid, contactid, {{contact_fields}}
FROM (
    SELECT *, row_number() OVER (ORDER BY {{contact_order}}) AS stg_id
    FROM ({{contact_matches}})
    WHERE changed
)
