SELECT ['both', 'estcivil', 'cor', 'total'][grouping(estcivil, cor) + 1] AS breakdown,
    estcivil, cor, count(*) AS n_students, avg(nt_ger) AS mean_score, avg(nu_idade) AS mean_age
FROM {{cohort_with_features}}
GROUP BY CUBE (estcivil, cor)
HAVING count(*) > 0
