WITH delivered AS (SELECT * FROM {{school_exam_stage_zone}} WHERE nu_ano = 2019),
zone AS (
    SELECT * FROM {{load_editions}} WHERE nu_ano <> 2019 OR NOT EXISTS (SELECT 1 FROM delivered)
    UNION ALL
    SELECT * FROM delivered
)
SELECT nu_ano, sg_uf_residencia, count(*) AS n_rows,
    count(DISTINCT nu_inscricao) AS n_registrations, max(nu_inscricao) AS last_registration
FROM zone
GROUP BY ALL
