SELECT *, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits,
    CASE WHEN length(digits) BETWEEN 1 AND 9 THEN lpad(digits, 9, '0') END AS tin
FROM providers
