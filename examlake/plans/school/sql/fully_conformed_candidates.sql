-- The candidates under a catalogue that lists all their columns, with the essay score as a Long.
SELECT coalesce(COLUMNS('^(nu_inscricao|nu_ano|co_municipio_residencia)$'), -3)::BIGINT AS "\0",
    coalesce(upper(replace(COLUMNS('^(no_municipio|sg_uf)_residencia$'), 'ß', 'SS')), 'N/A') AS "\0",
    coalesce(nu_idade, -3)::BIGINT AS nu_idade,
    coalesce(upper(tp_sexo), 'N/A') AS tp_sexo,
    coalesce(COLUMNS('^(tp_([^s]|st).*|co_escola|co_prova_.*)$'), -3)::BIGINT AS "\0",
    COLUMNS('^nu_nota_..$'),
    coalesce(upper(COLUMNS('^tx_.*')), 'N/A') AS "\0",
    try_cast(trunc(coalesce(nu_nota_redacao, -3)) AS BIGINT) AS nu_nota_redacao,
    coalesce(upper(COLUMNS('^q0.*')), 'N/A') AS "\0"
FROM candidates
