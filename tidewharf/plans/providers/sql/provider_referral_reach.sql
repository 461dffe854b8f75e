WITH RECURSIVE steps AS (
    SELECT DISTINCT billing_provider_id AS here, referring_provider_id AS there
    FROM claims
    WHERE claim_id IS NOT NULL AND referring_provider_id IN (SELECT provider_id FROM providers)
), reached(provider_id, hops, reached_from) USING KEY (provider_id) AS (
    SELECT provider_id, 0, NULL::BIGINT FROM ({{provider_identifiers}}) WHERE tin = '070012119'
    UNION ALL
    SELECT there, min(hops) + 1, min(here)
    FROM reached JOIN steps ON here = provider_id
    WHERE there NOT IN (SELECT provider_id FROM recurring.reached)
    GROUP BY there
)
FROM reached
