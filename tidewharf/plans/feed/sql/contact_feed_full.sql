SELECT update_id, '[' || {{contact_payload}} || ']' AS request_json,
    {{contact_answer}} AS response_status
FROM update_queue
