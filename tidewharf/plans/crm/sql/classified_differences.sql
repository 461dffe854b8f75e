SELECT DISTINCT * EXCLUDE (field), field[1] AS field_name,
    coalesce(field[2], '') AS matrix_value, coalesce(field[3], '') AS mirror_value,
    CASE WHEN mirror_value = '' THEN 'filled'
        WHEN matrix_value = '' THEN 'cleared'
        WHEN regexp_full_match(matrix_value, '-?[0-9]+(\.[0-9]+)?')
            AND regexp_full_match(mirror_value, '-?[0-9]+(\.[0-9]+)?')
            AND try_cast(matrix_value AS DECIMAL(38, 15))
                = try_cast(mirror_value AS DECIMAL(38, 15)) THEN 'number_format'
        ELSE 'changed' END AS change_kind
FROM compared
WHERE matrix_value <> mirror_value
