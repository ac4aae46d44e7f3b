WITH means AS (
    SELECT co_escola, nu_ano, count(*) AS n_scores, avg(nu_nota_mt) AS mean_score
    FROM {{load_editions}}
    WHERE co_escola IS NOT NULL AND nu_nota_mt BETWEEN 0 AND 1000
    GROUP BY ALL
)
SELECT m.*, p.mean_score AS previous_mean, m.mean_score - p.mean_score AS score_change
FROM means m LEFT JOIN means p ON p.co_escola = m.co_escola AND p.nu_ano = m.nu_ano - 1
