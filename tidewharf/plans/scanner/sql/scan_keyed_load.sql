SELECT file_path, element_index, feed, load_timestamp, element_key,
    element ->> 'finding_key' AS finding_key, element ->> 'asset_group_name' AS asset_group_name,
    element::VARCHAR AS payload
FROM ({{scanner_elements}})
