WITH cells AS (
    SELECT nu_ano, co_municipio_residencia, tp_sexo, tp_cor_raca,
        count(DISTINCT nu_inscricao) AS size
    FROM {{load_editions}}
    GROUP BY ALL
)
SELECT * EXCLUDE size,
    CASE
        WHEN size < 10 THEN 'small'
        WHEN count(*) FILTER (size < 10) OVER total = 1
            AND row_number() OVER (total ORDER BY size < 10, size, tp_sexo NULLS FIRST) = 1
        THEN 'complement'
        ELSE 'shown'
    END AS status,
    CASE WHEN status = 'shown' THEN size END AS n_candidates
FROM cells
WINDOW total AS (PARTITION BY nu_ano, co_municipio_residencia, tp_cor_raca)
