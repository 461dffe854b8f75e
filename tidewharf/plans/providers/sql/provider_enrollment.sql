WITH entries AS (
    SELECT provider_id, s.name AS status, p.name AS product,
        item.last_modified::DATE AS lastmodified
    FROM (SELECT DISTINCT provider_id, unnest(products) AS item FROM providers)
    LEFT JOIN ref_codes s ON s.code_set = 'product_status' AND s.code = item.status_id
    LEFT JOIN ref_codes p ON p.code_set = 'product_line' AND p.code = item.product_line_id
    WHERE item IS NOT NULL
), lists AS (
    SELECT provider_id, list(
        struct_pack(status, product, lastmodified)
        ORDER BY status NULLS FIRST, product NULLS FIRST, lastmodified NULLS FIRST
    ) AS enrollment
    FROM entries GROUP BY provider_id
)
SELECT provider_id, enrollment
FROM (SELECT DISTINCT provider_id FROM card_activity WHERE provider_id IS NOT NULL)
LEFT JOIN lists USING (provider_id)
