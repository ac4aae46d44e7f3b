WITH scores AS (
    SELECT nu_ano, sg_uf_residencia, co_escola, nu_nota_mt AS score,
        avg(nu_nota_mt) OVER (PARTITION BY nu_ano, sg_uf_residencia) AS state_mean,
        avg(nu_nota_mt) OVER (PARTITION BY nu_ano, sg_uf_residencia, co_escola) AS school_mean
    FROM {{load_editions}}
    WHERE co_escola IS NOT NULL AND nu_nota_mt BETWEEN 0 AND 1000
)
SELECT nu_ano, sg_uf_residencia, count(*) AS n_scores, count(DISTINCT co_escola) AS n_schools,
    avg((school_mean - state_mean) ** 2) AS between_variance,
    avg((score - school_mean) ** 2) AS within_variance,
    CASE
        WHEN min(score) < max(score) THEN between_variance / (between_variance + within_variance)
    END AS between_share
FROM scores
GROUP BY nu_ano, sg_uf_residencia
