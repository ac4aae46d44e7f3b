WITH decisions AS (
    SELECT * FROM score_revisions
    WHERE kind = 'void' OR kind = 'set' AND nu_nota BETWEEN 0 AND 1000
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nu_inscricao, area, revised_at ORDER BY revision_id DESC
    )
)
SELECT nu_inscricao, area, (row_number() OVER history)::INTEGER AS version, revision_id,
    CASE WHEN kind = 'set' THEN nu_nota END AS score,
    revised_at AS valid_from, lead(revised_at) OVER history AS valid_to
FROM decisions
WINDOW history AS (PARTITION BY nu_inscricao, area ORDER BY revised_at)
