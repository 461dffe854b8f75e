WITH schemas AS ({{current_schemas}})
SELECT *, (ntile((SELECT greatest(round(count(*) / 17), 1)::BIGINT FROM schemas)) OVER (
    ORDER BY database_name, schema_name))::INT AS batch_nbr
FROM schemas
