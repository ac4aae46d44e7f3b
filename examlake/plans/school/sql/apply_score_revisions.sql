WITH published AS (
    SELECT nu_inscricao, area, max(score) AS original_score FROM {{valid_scores}} GROUP BY ALL
),
decisions AS (
    SELECT * FROM {{score_revision_history}}
    WHERE valid_to IS NULL AND area IN ('cn', 'ch', 'lc', 'mt', 'redacao')
)
SELECT nu_inscricao, area, coalesce(score, original_score) AS score, original_score, revision_id
FROM published FULL JOIN decisions USING (nu_inscricao, area)
WHERE revision_id IS NULL OR decisions.score IS NOT NULL
