-- One row per candidate row and area with a valid score.
SELECT * FROM (
    SELECT *,
        unnest(['cn', 'ch', 'lc', 'mt', 'redacao']) AS area,
        unnest([nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao]) AS score
    FROM candidates
)
WHERE score BETWEEN 0 AND 1000
