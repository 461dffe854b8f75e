-- All columns but update_id, whose values are open.
SELECT DISTINCT accountid, contactid, {{contact_fields}}
FROM ({{contact_matches}})
WHERE (changed OR mkt_relevant = '0')
    AND strftime(create_date, '%Y-%m') BETWEEN '2006-01' AND '2010-12'
