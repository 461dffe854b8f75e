SELECT DISTINCT accountid, contactid, {{contact_fields}}
FROM ({{contact_matches}})
WHERE changed
