SELECT element_key AS asset_id, file_path, element ->> 'asset_name' AS asset_name,
    element ->> 'ip_address' AS ip_address, element ->> 'asset_criticality' AS asset_criticality,
    element ->> 'scan_date' AS scan_date, min(load_timestamp) OVER asset AS first_loaded,
    max(load_timestamp) OVER asset AS last_loaded, count(*) OVER asset AS sightings
FROM ({{scanner_elements}})
WHERE feed = 'asset' AND element_key IS NOT NULL
WINDOW asset AS (PARTITION BY element_key)
QUALIFY row_number() OVER (
    PARTITION BY element_key ORDER BY load_timestamp DESC, file_path DESC, element_index DESC) = 1
