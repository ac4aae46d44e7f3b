-- Every record of the exam files, typed, with the place it came from.
SELECT file_id, line_no, landed_at,
    max(as_long) FILTER (name = 'NU_INSCRICAO') AS nu_inscricao,
    max(as_int) FILTER (name = 'NU_ANO') AS nu_ano,
    max(as_long) FILTER (name = 'CO_MUNICIPIO_RESIDENCIA') AS co_municipio_residencia,
    max(text) FILTER (name = 'NO_MUNICIPIO_RESIDENCIA') AS no_municipio_residencia,
    max(text) FILTER (name = 'SG_UF_RESIDENCIA') AS sg_uf_residencia,
    max(as_int) FILTER (name = 'NU_IDADE') AS nu_idade,
    max(text) FILTER (name = 'TP_SEXO') AS tp_sexo,
    max(as_int) FILTER (name = 'TP_ESTADO_CIVIL') AS tp_estado_civil,
    max(as_int) FILTER (name = 'TP_COR_RACA') AS tp_cor_raca,
    max(as_int) FILTER (name = 'TP_NACIONALIDADE') AS tp_nacionalidade,
    max(as_int) FILTER (name = 'TP_ST_CONCLUSAO') AS tp_st_conclusao,
    max(as_int) FILTER (name = 'TP_ANO_CONCLUIU') AS tp_ano_concluiu,
    max(as_long) FILTER (name = 'CO_ESCOLA') AS co_escola,
    max(as_int) FILTER (name = 'TP_DEPENDENCIA_ADM_ESC') AS tp_dependencia_adm_esc,
    max(as_int) FILTER (name = 'TP_LOCALIZACAO_ESC') AS tp_localizacao_esc,
    max(as_long) FILTER (name = 'IN_TEMPO_ADICIONAL') AS in_tempo_adicional,
    max(as_int) FILTER (name = 'TP_PRESENCA_CN') AS tp_presenca_cn,
    max(as_int) FILTER (name = 'TP_PRESENCA_CH') AS tp_presenca_ch,
    max(as_int) FILTER (name = 'TP_PRESENCA_LC') AS tp_presenca_lc,
    max(as_int) FILTER (name = 'TP_PRESENCA_MT') AS tp_presenca_mt,
    max(as_int) FILTER (name = 'CO_PROVA_CN') AS co_prova_cn,
    max(as_int) FILTER (name = 'CO_PROVA_CH') AS co_prova_ch,
    max(as_int) FILTER (name = 'CO_PROVA_LC') AS co_prova_lc,
    max(as_int) FILTER (name = 'CO_PROVA_MT') AS co_prova_mt,
    max(as_double) FILTER (name = 'NU_NOTA_CN') AS nu_nota_cn,
    max(as_double) FILTER (name = 'NU_NOTA_CH') AS nu_nota_ch,
    max(as_double) FILTER (name = 'NU_NOTA_LC') AS nu_nota_lc,
    max(as_double) FILTER (name = 'NU_NOTA_MT') AS nu_nota_mt,
    max(text) FILTER (name = 'TX_RESPOSTAS_CN') AS tx_respostas_cn,
    max(text) FILTER (name = 'TX_RESPOSTAS_CH') AS tx_respostas_ch,
    max(text) FILTER (name = 'TX_RESPOSTAS_LC') AS tx_respostas_lc,
    max(text) FILTER (name = 'TX_RESPOSTAS_MT') AS tx_respostas_mt,
    max(text) FILTER (name = 'TX_GABARITO_CN') AS tx_gabarito_cn,
    max(text) FILTER (name = 'TX_GABARITO_CH') AS tx_gabarito_ch,
    max(text) FILTER (name = 'TX_GABARITO_LC') AS tx_gabarito_lc,
    max(text) FILTER (name = 'TX_GABARITO_MT') AS tx_gabarito_mt,
    max(as_double) FILTER (name = 'NU_NOTA_REDACAO') AS nu_nota_redacao,
    max(text) FILTER (name = 'Q001') AS q001,
    max(text) FILTER (name = 'Q002') AS q002,
    max(text) FILTER (name = 'Q004') AS q004,
    max(text) FILTER (name = 'Q006') AS q006,
    max(text) FILTER (name = 'Q025') AS q025
FROM {{delivered_cells}}
GROUP BY file_id, line_no, landed_at
