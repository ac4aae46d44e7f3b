SELECT *,
    rank() OVER (PARTITION BY nu_ano, area ORDER BY score DESC) AS national_rank,
    100 * cume_dist() OVER (PARTITION BY nu_ano, area ORDER BY score) AS percentile
FROM (
    SELECT nu_ano, area, nu_inscricao, max(score) AS score
    FROM {{valid_scores}}
    WHERE nu_ano <> -3
    GROUP BY ALL
)
