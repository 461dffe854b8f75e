SELECT DISTINCT database_name, schema_name, table_name, column_name,
    printf('alter table %s MODIFY COLUMN %s comment ''%s'';', full_name, column_name, text)
        AS comment_statement
FROM ({{owned_descriptions}})
SEMI JOIN (
    FROM catalog_objects
    WHERE origin = 'inventory' AND object_level = 'TABLE' AND content_definition IS NOT NULL
) USING (database_name, schema_name)
WHERE object_level = 'COLUMN' AND column_name IS NOT NULL
