WITH newest AS (
    SELECT *, concat_ws('.', database_name, schema_name, table_name) AS full_name,
        replace(description, '''', '') AS text
    FROM ({{catalog_description_load}})
    WHERE object_name IS NOT NULL AND description IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY database_name, schema_name, table_name, object_domain, object_name
        ORDER BY file_path DESC, entry_nbr DESC) = 1
)
SELECT database_name, schema_name, table_name, object_domain, object_name,
    CASE object_domain
        WHEN 'TABLE' THEN printf('alter table %s set comment = ''%s'';', full_name, text)
        ELSE printf('alter table %s MODIFY COLUMN %s comment ''%s'';', full_name, object_name, text)
    END AS comment_statement
FROM newest
