WITH unlabelled AS (SELECT * FROM candidates)
SELECT nu_inscricao, nm_cor_raca, nm_estado_civil, nm_nacionalidade, nm_situacao_ens_medio,
    nm_ano_conclusao, nm_dependencia_adm_esc
FROM {{labelled_rows}}
