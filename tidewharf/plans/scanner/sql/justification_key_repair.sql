SELECT file_path, element_index,
    coalesce(element_key, element ->> 'justification_key') AS justification_key,
    CASE WHEN element_key IS NOT NULL THEN 'finding_justification_key'
        WHEN justification_key IS NOT NULL THEN 'justification_key' END AS key_member,
    element ->> 'finding_key' AS finding_key
FROM ({{scanner_elements}})
WHERE feed = 'justifications'
