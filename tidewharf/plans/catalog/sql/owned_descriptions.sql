SELECT *, concat_ws('.', database_name, schema_name, table_name) AS full_name,
    replace(content_definition, '''', '') AS text
FROM catalog_objects
SEMI JOIN ({{current_schemas}}) USING (database_name, schema_name)
SEMI JOIN (
    FROM catalog_objects
    WHERE origin = 'live' AND object_level = 'TABLE' AND deleted IS NULL
        AND table_type = 'BASE TABLE' AND table_owner = 'WAREHOUSE_ADMIN'
) USING (database_name, schema_name, table_name)
WHERE origin = 'inventory' AND content_definition IS NOT NULL
