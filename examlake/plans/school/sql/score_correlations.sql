WITH pairs AS (
    SELECT nu_ano, areas[1] AS area_a, areas[2] AS area_b,
        scores[area_a] AS a, scores[area_b] AS b,
        a BETWEEN 0 AND 1000 AND b BETWEEN 0 AND 1000 AS usable
    FROM (
        SELECT nu_ano,
            MAP {
                'cn': nu_nota_cn, 'ch': nu_nota_ch, 'lc': nu_nota_lc, 'mt': nu_nota_mt,
                'redacao': nu_nota_redacao
            } AS scores,
            unnest([
                ['ch', 'cn'], ['ch', 'lc'], ['ch', 'mt'], ['ch', 'redacao'], ['cn', 'lc'],
                ['cn', 'mt'], ['cn', 'redacao'], ['lc', 'mt'], ['lc', 'redacao'], ['mt', 'redacao']
            ]) AS areas
        FROM {{load_editions}}
    )
)
SELECT nu_ano, area_a, area_b, count(*) FILTER (usable) AS n_pairs,
    CASE
        WHEN count(DISTINCT a) FILTER (usable) > 1 AND count(DISTINCT b) FILTER (usable) > 1
        THEN corr(a, b) FILTER (usable)
    END AS correlation
FROM pairs
GROUP BY ALL
