SELECT *, database_name || '.' || schema_name || '.' || table_name AS full_name
FROM ({{current_tables}})
WHERE upper(database_name) = 'CORE_DW' AND upper(schema_name) = 'REPORTING'
