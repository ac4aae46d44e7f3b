WITH versions AS (SELECT DISTINCT * FROM candidates),
differing AS (
    SELECT nu_inscricao, column_name
    FROM (SELECT nu_inscricao, COLUMNS(* EXCLUDE nu_inscricao)::VARCHAR FROM versions)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE nu_inscricao)))
    GROUP BY ALL
    HAVING count(DISTINCT [text]) > 1
)
SELECT nu_inscricao, n_rows, n_versions,
    string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
FROM differing
JOIN (SELECT nu_inscricao, count(*) AS n_rows FROM candidates GROUP BY ALL) USING (nu_inscricao)
JOIN (SELECT nu_inscricao, count(*) AS n_versions FROM versions GROUP BY ALL) USING (nu_inscricao)
GROUP BY ALL
