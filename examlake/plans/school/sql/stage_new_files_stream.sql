SELECT file_id, nu_ano, count(*) AS n_rows, count(DISTINCT nu_inscricao) AS n_registrations
FROM {{delivered_rows}}
WHERE nu_ano <> -3 AND file_id IN (
    SELECT first(file_id ORDER BY landed_at, file_id) FROM candidate_files GROUP BY file_name
)
GROUP BY ALL
