SELECT update_id, row_cre_dt, response_status,
    CASE WHEN NOT coalesce(json_valid(response_json), false) THEN 'raw'
        WHEN json_type(response_json) = 'OBJECT' THEN 'object'
        ELSE 'other_json' END AS body_kind,
    CASE WHEN {{is_acknowledgement}} THEN 'delivered'
        WHEN response_status = 200 AND body_kind = 'other_json' THEN 'delivered'
        WHEN response_status = 200 THEN 'rejected'
        WHEN coalesce(response_status IN (401, 429, 500, 502, 503, 504), true) THEN 'retryable'
        ELSE 'failed' END AS outcome
FROM response_log
