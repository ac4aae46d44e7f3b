WITH unlabelled AS (SELECT * FROM candidates)
SELECT nu_inscricao, nm_localizacao_esc FROM {{labelled_rows}}
