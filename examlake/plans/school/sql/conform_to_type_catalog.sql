WITH wanted AS (
    SELECT file_id, line_no, unnest((
        SELECT list({coluna: coluna, tipo: tipo}) FROM type_catalog
        WHERE NOT (coluna = 'IN_TEMPO_ADICIONAL' AND tipo = 'Long')
    ), recursive := true)
    FROM {{delivered_lines}}
    WHERE fault IS NULL
)
SELECT coluna,
    CASE WHEN tipo = 'Long' THEN if(text IS NULL, -3, as_long) END AS long_value,
    CASE WHEN tipo = 'Double' THEN as_double END AS double_value,
    -- DuckDB maps each letter to one letter, where Unicode upper-cases a sharp s to two.
    CASE
        WHEN tipo NOT IN ('Long', 'Double') THEN coalesce(upper(replace(text, 'ß', 'ss')), 'N/A')
    END AS text_value,
    count(*) AS n_rows
FROM wanted
LEFT JOIN (SELECT *, name AS coluna FROM {{delivered_cells}}) USING (file_id, line_no, coluna)
GROUP BY ALL
