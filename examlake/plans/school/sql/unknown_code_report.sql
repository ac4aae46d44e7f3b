WITH known(column_name, lowest, highest) AS (
    VALUES ('tp_cor_raca', 0, 5), ('tp_estado_civil', 0, 4), ('tp_nacionalidade', 0, 4),
        ('tp_st_conclusao', 1, 4), ('tp_ano_concluiu', 0, 13), ('tp_dependencia_adm_esc', 1, 4),
        ('tp_localizacao_esc', 1, 2)
)
SELECT nu_ano, column_name, unknown_code, count(*) AS n_rows,
    count(*) / max(year_rows) AS row_share, min(nu_inscricao) AS first_registration
FROM (SELECT *, count(*) OVER (PARTITION BY nu_ano) AS year_rows FROM candidates)
    UNPIVOT (unknown_code FOR column_name IN (
        tp_cor_raca, tp_estado_civil, tp_nacionalidade, tp_st_conclusao, tp_ano_concluiu,
        tp_dependencia_adm_esc, tp_localizacao_esc
    ))
JOIN known USING (column_name)
WHERE unknown_code NOT BETWEEN lowest AND highest
GROUP BY ALL
