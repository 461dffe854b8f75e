coalesce(response_status = 200 AND CASE WHEN json_valid(response_json)
    THEN json_extract(response_json, '$.success')::VARCHAR = 'true' END, false)
