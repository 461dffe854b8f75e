WITH RECURSIVE held AS (
    SELECT provider_id, 'bank' AS kind, bank_id AS value FROM ({{provider_banks}})
    UNION ALL
    SELECT provider_id, 'npi', npi FROM providers WHERE regexp_full_match(npi, '[0-9]{10}')
    UNION ALL
    SELECT provider_id, 'tin', tin FROM ({{provider_identifiers}}) WHERE tin <> '000000000'
), links AS (
    SELECT DISTINCT a.provider_id AS here, b.provider_id AS there
    FROM held a JOIN held b USING (kind, value)
), reachable(provider_id, other) AS (
    SELECT provider_id, provider_id FROM providers
    UNION
    SELECT provider_id, there FROM reachable JOIN links ON here = other
)
SELECT provider_id, min(other) AS ring_id, count(*) AS ring_size
FROM reachable
GROUP BY provider_id
