SELECT database_name, schema_name, table_name FROM catalog_objects
WHERE object_level = 'TABLE' AND origin = 'inventory' AND table_name IS NOT NULL
INTERSECT
SELECT database_name, schema_name, table_name FROM catalog_objects
WHERE object_level = 'TABLE' AND origin = 'live' AND deleted IS NULL
