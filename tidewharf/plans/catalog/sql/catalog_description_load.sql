WITH documents AS (
    SELECT file_path, CASE WHEN json_valid(content) THEN content::JSON END AS document
    FROM landed_files WHERE starts_with(file_path, 'descriptions/')
), results AS (
    SELECT file_path, document ->> '$.TABLE[0].database_name' AS database_name,
        document ->> '$.TABLE[0].schema_name' AS schema_name,
        document ->> '$.TABLE[0].name' AS table_name,
        [json_extract(document, '$.TABLE[0]')] || json_extract(document, '$.COLUMNS[*]') AS entries
    FROM documents
), usable AS (
    SELECT *, unnest(range(len(entries)))::INT AS entry_nbr, unnest(entries) AS entry
    FROM results
    SEMI JOIN ({{current_tables}}) USING (database_name, schema_name, table_name)
    SEMI JOIN ({{current_schemas}}) USING (database_name, schema_name)
)
SELECT file_path, entry_nbr, CASE entry_nbr WHEN 0 THEN 'TABLE' ELSE 'COLUMN' END AS object_domain,
    database_name, schema_name, table_name,
    entry ->> 'name' AS object_name, entry ->> 'description' AS description
FROM usable
