WITH described AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS column_position,
        CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(column_type) END AS column_type
    FROM (DESCRIBE candidates)
),
cells AS (
    SELECT column_name, if(column_type = 'double' AND text = '-0.0', '0.0', text) AS text,
        CASE
            WHEN text IS NULL THEN 'null'
            WHEN column_type = 'double' AND text IN ('nan', '-nan') THEN 'nan'
            WHEN if(column_type = 'string', text = 'N/A', text IN ('-3', '-3.0')) THEN 'sentinel'
            WHEN regexp_full_match(text, ' *') THEN 'blank'
            ELSE 'real'
        END AS kind
    FROM (SELECT COLUMNS(*)::VARCHAR FROM candidates)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    JOIN described USING (column_name)
)
SELECT column_name, column_position, column_type,
    count(*) FILTER (kind = 'null') AS n_null,
    count(*) FILTER (kind = 'nan') AS n_nan,
    count(*) FILTER (kind = 'sentinel') AS n_sentinel,
    count(*) FILTER (kind = 'blank') AS n_blank,
    count(*) FILTER (kind = 'real') AS n_real,
    count(DISTINCT text) FILTER (kind = 'real') AS n_distinct
FROM described LEFT JOIN cells USING (column_name)
GROUP BY ALL
