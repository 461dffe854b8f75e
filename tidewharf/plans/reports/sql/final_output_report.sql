WITH amounts(table_name, day, amount) AS (
    SELECT 'claims', date_value, billed_amount
    FROM claims JOIN ref_codes ON code_set = 'date' AND code = received_date_key
    UNION ALL
    SELECT 'card_activity', received_at::DATE, pymt_amt FROM card_activity
)
SELECT (row_number() OVER (ORDER BY day DESC, table_name))::INT AS line_nbr, table_name,
    day::VARCHAR AS report_date, count(*)::VARCHAR AS record_count,
    coalesce(sum(amount), 0)::VARCHAR AS amount
FROM amounts
WHERE day IS NOT NULL
GROUP BY table_name, day
QUALIFY line_nbr <= 100
