SELECT * EXCLUDE (element_key), coalesce(
    element_key, CASE feed WHEN 'justifications' THEN element ->> 'justification_key' END
) AS key
FROM ({{scanner_elements}})
WHERE key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, key ORDER BY load_timestamp DESC, file_path DESC, element_index DESC) = 1
