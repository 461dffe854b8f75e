SELECT database_name, schema_name FROM catalog_objects
WHERE object_level = 'SCHEMA' AND origin = 'inventory'
INTERSECT
SELECT database_name, schema_name FROM catalog_objects
WHERE object_level = 'SCHEMA' AND origin = 'live' AND deleted IS NULL
