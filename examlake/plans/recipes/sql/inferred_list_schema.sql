SELECT row_number() OVER (ORDER BY min(place), name)::INTEGER AS column_position,
    name AS column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(as_int) THEN 'int'
        WHEN count(as_long) THEN 'bigint'
        WHEN count(as_double) THEN 'double'
        ELSE 'string'
    END AS column_type
FROM {{listed_cells}}
GROUP BY name
