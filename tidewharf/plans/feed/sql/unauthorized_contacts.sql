SELECT update_id, row_cre_dt,
    nullif(regexp_extract(request_json, '"CONTACTID"\s*:\s*"([^"]+)"', 1), '') AS contactid
FROM response_log
WHERE response_status = 401
