-- All columns but update_id, whose values are open.
SELECT 1::BIGINT AS load_nbr, contactid, {{contact_payload}} AS request_json,
    {{contact_answer}} AS response_status, 1 AS load_status
FROM ({{distinct_contact_changes}})
