WITH tables AS (
    SELECT database_name, schema_name, table_name,
        count(*) FILTER (origin = 'live' AND deleted IS NULL) > 0 AS live,
        count(*) FILTER (origin = 'inventory') > 0 AS inventoried,
        count(*) FILTER (
            origin = 'inventory' AND trim(content_definition, E' \t\r\n') <> '') > 0 AS described
    FROM catalog_objects
    WHERE object_level = 'TABLE' AND table_name IS NOT NULL
    GROUP BY ALL
)
SELECT database_name, schema_name, count(*) FILTER (live) AS live_tables,
    count(*) FILTER (live AND NOT inventoried) AS missing_tables,
    count(*) FILTER (live AND described) AS described_tables,
    count(*) FILTER (inventoried AND NOT live) AS stale_tables
FROM tables
WHERE live OR inventoried
GROUP BY ALL
