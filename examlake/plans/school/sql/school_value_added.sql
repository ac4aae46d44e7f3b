SELECT nu_ano, co_escola, count(*) AS n_scores, avg(nu_nota_mt) AS mean_score,
    avg(ahead) AS value_added, stddev_samp(ahead) / sqrt(count(*)) AS standard_error
FROM (
    SELECT *, nu_nota_mt - avg(nu_nota_mt) OVER (PARTITION BY nu_ano, q006, q001) AS ahead
    FROM {{load_editions}}
    WHERE co_escola IS NOT NULL AND nu_nota_mt BETWEEN 0 AND 1000
)
GROUP BY ALL
HAVING count(*) >= 10
