SELECT place // 50 + 1 AS page_nbr, min(update_id) AS first_update_id, accountid,
    count(*)::INT AS contact_count,
    json_merge_patch('{}', json_object(
        'ACCOUNTID', accountid,
        'contactsInfo',
        list(json_merge_patch('{}', json_object({{contact_members}})) ORDER BY place)
    ))::VARCHAR AS request_json
FROM ({{pending_updates}})
GROUP BY page_nbr, accountid
