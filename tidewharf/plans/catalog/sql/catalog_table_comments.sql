SELECT DISTINCT database_name, schema_name, table_name,
    printf('alter table %s set comment = ''%s'';', full_name, text) AS comment_statement
FROM ({{owned_descriptions}})
WHERE object_level = 'TABLE'
