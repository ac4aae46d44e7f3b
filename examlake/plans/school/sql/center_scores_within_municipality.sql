SELECT nu_inscricao, nu_ano, co_municipio_residencia, nu_nota_mt,
    nu_nota_mt - avg(nu_nota_mt) OVER peers AS centred,
    CASE
        WHEN min(nu_nota_mt) OVER peers < max(nu_nota_mt) OVER peers
        THEN centred / stddev_samp(nu_nota_mt) OVER peers
    END AS z_score
FROM {{load_editions}}
WHERE nu_nota_mt BETWEEN 0 AND 1000
WINDOW peers AS (PARTITION BY nu_ano, co_municipio_residencia)
