-- The time of recording is open, and left out here.
WITH parts AS (
    SELECT batch_id AS load_nbr, ((stg_id - 1) % 5000 // 2000 + 1)::INT AS part_nbr,
        count(*) AS sent, count(*) - count(*) FILTER (contains(mkt_email, '@')) AS failed
    FROM ({{contact_stage_batches}})
    GROUP BY ALL
)
SELECT load_nbr, part_nbr, (sum(sent) OVER so_far)::BIGINT AS sent_rows,
    (sum(failed) OVER so_far)::BIGINT AS failed_rows,
    (sum(sent) OVER (PARTITION BY load_nbr) - sum(sent) OVER so_far)::BIGINT AS remaining_rows
FROM parts
WINDOW so_far AS (PARTITION BY load_nbr ORDER BY part_nbr)
