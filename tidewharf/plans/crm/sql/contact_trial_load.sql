WITH candidates AS (
    SELECT DISTINCT mkt_relevant, contactid, accountid, {{contact_fields}}
    FROM ({{contact_matches}})
    WHERE changed OR mkt_relevant = '0'
)
SELECT mkt_relevant,
    (row_number() OVER (PARTITION BY mkt_relevant ORDER BY {{contact_order}}))::INT AS trial_nbr,
    * EXCLUDE (mkt_relevant)
FROM candidates
QUALIFY trial_nbr <= 1000
