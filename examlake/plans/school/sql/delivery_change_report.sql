WITH latest AS (
    SELECT * EXCLUDE (line_no, landed_at) FROM {{delivered_rows}}
    WHERE nu_ano <> -3 AND nu_inscricao IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nu_inscricao ORDER BY landed_at DESC, file_id DESC, line_no DESC
    )
),
cells AS (
    SELECT nu_inscricao, file_id::BIGINT AS file_id, column_name,
        if(column_name LIKE 'nu_nota%', nullif(if(cell = '-0.0', '0.0', cell), 'nan'), cell) AS cell
    FROM (
        SELECT COLUMNS(*)::VARCHAR FROM (FROM latest UNION ALL BY NAME FROM {{load_editions}})
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (nu_inscricao, file_id))))
),
old AS (SELECT nu_inscricao, column_name, list(cell) AS olds FROM cells WHERE file_id IS NULL GROUP BY ALL),
outcomes AS (
    SELECT file_id, column_name, CASE
        WHEN olds IS NULL THEN 'new'
        WHEN len([1 FOR other IN olds IF other IS NOT DISTINCT FROM cell]) > 0 THEN 'same'
        WHEN cell IS NULL THEN 'cleared'
        WHEN list_count(olds) = 0 THEN 'filled'
        ELSE 'changed' END AS outcome
    FROM cells LEFT JOIN old USING (nu_inscricao, column_name)
    WHERE file_id IS NOT NULL
)
SELECT file_id, column_name,
    count(*) FILTER (outcome = 'new') AS n_new, count(*) FILTER (outcome = 'same') AS n_same,
    count(*) FILTER (outcome = 'cleared') AS n_cleared, count(*) FILTER (outcome = 'filled') AS n_filled,
    count(*) FILTER (outcome = 'changed') AS n_changed
FROM outcomes JOIN (SELECT file_id, names FROM {{delivered_headers}}) USING (file_id)
WHERE list_contains(names, upper(column_name))
GROUP BY ALL
