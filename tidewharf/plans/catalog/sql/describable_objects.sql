-- The objects that generate_descriptions must describe.
WITH tables AS ({{current_tables}})
SELECT 'TABLE' AS object_domain, *, table_name AS object_name FROM tables
UNION
SELECT 'COLUMN', database_name, schema_name, table_name, column_name
FROM catalog_objects SEMI JOIN tables USING (database_name, schema_name, table_name)
WHERE origin = 'inventory' AND object_level = 'COLUMN' AND column_name IS NOT NULL
