-- DuckDB maps each letter to one letter, where Unicode upper-cases a sharp s to two.
SELECT nu_inscricao, upper(replace(no_municipio_residencia, 'ß', 'ss')) AS no_municipio_residencia,
    upper(sg_uf_residencia) AS sg_uf_residencia
FROM candidates
