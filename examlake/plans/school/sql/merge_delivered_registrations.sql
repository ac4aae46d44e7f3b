WITH initial AS (
    SELECT nu_inscricao, nu_ano, nu_idade, sg_uf_residencia FROM {{load_editions}}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nu_inscricao
        ORDER BY nu_ano DESC, nu_idade DESC NULLS LAST, sg_uf_residencia DESC NULLS LAST
    )
),
latest AS (
    SELECT * FROM {{delivered_rows}}
    WHERE nu_ano <> -3 AND nu_inscricao IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nu_inscricao ORDER BY landed_at DESC, file_id DESC, line_no DESC
    )
)
SELECT nu_inscricao, nu_ano, nu_idade, sg_uf_residencia,
    if(nu_inscricao IN (SELECT nu_inscricao FROM initial), 'updated', 'inserted') AS outcome,
    file_id
FROM latest
UNION ALL
SELECT *, 'kept', NULL FROM initial ANTI JOIN latest USING (nu_inscricao)
