-- Exact while each year fits one file; beyond that, files differ from the mean by a few rows.
SELECT nu_ano, count(*) AS n_rows, count(DISTINCT nu_inscricao) AS n_registrations,
    least(ceil(n_rows / 100000), 3000)::BIGINT AS n_files,
    ceil(n_rows / n_files)::BIGINT AS largest_file_rows
FROM {{load_editions}}
GROUP BY nu_ano
