SELECT file_path, element_index, feed, load_timestamp, element_key, element::VARCHAR AS payload
FROM ({{scanner_elements}})
