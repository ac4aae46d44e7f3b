WITH named AS (
    SELECT name, count(*) AS n_files
    FROM (SELECT unnest(list_distinct(names)) AS name FROM {{delivered_headers}} WHERE name_matches)
    GROUP BY name
)
SELECT name AS column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(as_int) THEN 'int'
        WHEN count(as_long) THEN 'bigint'
        WHEN count(as_double) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    n_files, count(text) AS n_values, count(text) - count(as_double) AS n_non_numeric
FROM named LEFT JOIN {{delivered_cells}} USING (name)
GROUP BY name, n_files
