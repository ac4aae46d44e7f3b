WITH published AS (
    SELECT nu_inscricao, area, max(score) AS original FROM {{valid_scores}} GROUP BY ALL
)
SELECT area,
    CASE
        WHEN score IS NULL THEN 'withdrawn'
        WHEN original IS NULL THEN 'granted'
        WHEN score > original THEN 'raised'
        WHEN score < original THEN 'lowered'
        ELSE 'confirmed'
    END AS outcome,
    count(*) AS n_scores, avg(score - original) AS mean_change
FROM {{score_revision_history}} LEFT JOIN published USING (nu_inscricao, area)
WHERE valid_to IS NULL AND area IN ('cn', 'ch', 'lc', 'mt', 'redacao')
GROUP BY ALL
