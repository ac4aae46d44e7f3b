WITH schools AS (
    SELECT nu_ano, sg_uf_residencia, co_escola, count(*) AS n_candidates,
        avg((nu_nota_cn + nu_nota_ch + nu_nota_lc + nu_nota_mt + nu_nota_redacao) / 5) AS mean_score
    FROM (SELECT DISTINCT * FROM {{load_editions}})
    WHERE co_escola IS NOT NULL AND sg_uf_residencia IS NOT NULL
        AND COLUMNS('^nu_nota_') BETWEEN 0 AND 1000
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT nu_ano, sg_uf_residencia,
    row_number() OVER (
        PARTITION BY nu_ano, sg_uf_residencia ORDER BY round(mean_score, 6) DESC, co_escola
    )::INTEGER AS school_rank,
    co_escola, n_candidates, mean_score
FROM schools
QUALIFY school_rank <= 10
