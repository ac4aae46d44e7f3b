SELECT nu_ano, q006, area, count(*) AS n_scores, min(score) AS min_score,
    quantile_cont(score, 0.25) AS p25, quantile_cont(score, 0.5) AS p50,
    quantile_cont(score, 0.75) AS p75, max(score) AS max_score
FROM {{valid_scores}}
WHERE nu_ano <> -3
GROUP BY ALL
