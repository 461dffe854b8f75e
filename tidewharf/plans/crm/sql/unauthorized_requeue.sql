WITH mentions AS (
    SELECT unnest(regexp_extract_all(request_json, '"CONTACTID"\s*:\s*"([^"]+)"', 1)) AS contactid,
        row_cre_dt, response_status, {{is_acknowledgement}} AS acknowledged
    FROM response_log
)
SELECT DISTINCT * EXCLUDE (create_date)
FROM ({{contacts_as_text}})
WHERE contactid IN (
    SELECT contactid FROM mentions refusal
    WHERE response_status = 401 AND NOT EXISTS (
        FROM mentions later
        WHERE later.acknowledged AND later.contactid = refusal.contactid
            AND later.row_cre_dt > refusal.row_cre_dt
    )
)
