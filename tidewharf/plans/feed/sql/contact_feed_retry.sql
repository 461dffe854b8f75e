WITH scripts AS (
    SELECT update_id,
        list(response_status ORDER BY row_cre_dt, response_status NULLS FIRST) AS logged
    FROM (SELECT DISTINCT update_id, row_cre_dt, response_status FROM response_log)
    GROUP BY update_id
), replayed AS (
    SELECT update_id, place, coalesce(logged, []) || [200, 200, 200] AS answers,
        [s IS NULL OR s IN (401, 429, 500, 502, 503, 504) FOR s IN answers] AS again
    FROM ({{pending_updates}}) LEFT JOIN scripts USING (update_id)
)
SELECT update_id, place // 2000 + 1 AS batch_nbr, (place % 2000 // 15 + 1)::INT AS wave_nbr,
    CASE WHEN NOT again[1] THEN 1 WHEN NOT again[2] THEN 2 ELSE 3 END AS tries,
    answers[tries] AS response_status
FROM replayed
