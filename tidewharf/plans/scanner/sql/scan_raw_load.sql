SELECT file_path, file_name, load_timestamp, feed,
    CASE WHEN feed IS NULL THEN 'unrouted' WHEN document IS NULL THEN 'malformed'
        ELSE 'loaded' END AS outcome,
    CASE outcome WHEN 'loaded' THEN coalesce(len(entries), 0) END AS element_count
FROM ({{scanner_files}})
