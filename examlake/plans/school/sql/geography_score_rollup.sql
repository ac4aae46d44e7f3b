SELECT
    CASE grouping(sg_uf_residencia, co_municipio_residencia)
        WHEN 0 THEN 'municipality' WHEN 1 THEN 'state' ELSE 'year'
    END AS geo_level,
    nu_ano, sg_uf_residencia, co_municipio_residencia,
    count(*) AS n_rows, count(DISTINCT nu_inscricao) AS n_registrations,
    avg(nu_nota_mt) FILTER (nu_nota_mt BETWEEN 0 AND 1000) AS mean_math,
    avg(nu_nota_redacao) FILTER (nu_nota_redacao BETWEEN 0 AND 1000) AS mean_essay
FROM {{load_editions}}
GROUP BY nu_ano, ROLLUP (sg_uf_residencia, co_municipio_residencia)
