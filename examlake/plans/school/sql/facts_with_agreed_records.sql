-- All columns but the two keys, whose values are free.
WITH facts AS (SELECT DISTINCT * FROM {{load_editions}}),
votes AS (
    SELECT *,
        count(no_municipio_residencia) OVER (PARTITION BY co_municipio_residencia, no_municipio_residencia) AS a,
        count(sg_uf_residencia) OVER (PARTITION BY co_municipio_residencia, sg_uf_residencia) AS b,
        count(tp_dependencia_adm_esc) OVER (PARTITION BY co_escola, tp_dependencia_adm_esc) AS c,
        count(tp_localizacao_esc) OVER (PARTITION BY co_escola, tp_localizacao_esc) AS d
    FROM facts
),
municipalities AS (
    SELECT co_municipio_residencia,
        first(no_municipio_residencia ORDER BY a DESC, no_municipio_residencia) AS no_municipio_residencia,
        first(sg_uf_residencia ORDER BY b DESC, sg_uf_residencia) AS sg_uf_residencia
    FROM votes GROUP BY 1
),
schools AS (
    SELECT co_escola,
        first(tp_dependencia_adm_esc ORDER BY c DESC, tp_dependencia_adm_esc) AS tp_dependencia_adm_esc,
        first(tp_localizacao_esc ORDER BY d DESC, tp_localizacao_esc) AS tp_localizacao_esc
    FROM votes GROUP BY 1
)
SELECT nu_inscricao, nu_ano, co_municipio_residencia, m.no_municipio_residencia, m.sg_uf_residencia,
    co_escola, s.tp_dependencia_adm_esc, s.tp_localizacao_esc,
    nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao
FROM facts LEFT JOIN municipalities m USING (co_municipio_residencia) LEFT JOIN schools s USING (co_escola)
