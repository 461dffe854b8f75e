SELECT *, row_number() OVER (ORDER BY row_cre_dt, update_id) - 1 AS place
FROM update_queue
WHERE row_cre_dt > TIMESTAMP '1990-01-01'
