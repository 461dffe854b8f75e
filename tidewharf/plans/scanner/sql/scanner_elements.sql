SELECT *, element ->> ('/' || key_member) AS element_key
FROM (
    SELECT file_path, file_name, load_timestamp, feed, key_member,
        unnest(range(len(entries)))::INT AS element_index, unnest(entries) AS element
    FROM ({{scanner_files}})
)
