-- Every sheet with the positions of its items and its number right.
SELECT *,
    [i FOR i IN range(1, length(answer_key) + 1) IF answer_key[i] BETWEEN 'A' AND 'E'] AS items,
    len([i FOR i IN items IF answers[i] = answer_key[i]])::INTEGER AS n_right
FROM (
    SELECT nu_inscricao, nu_ano, co_escola, tp_sexo,
        unnest(['cn', 'ch', 'lc', 'mt']) AS area,
        unnest([tx_gabarito_cn, tx_gabarito_ch, tx_gabarito_lc, tx_gabarito_mt]) AS answer_key,
        unnest([tx_respostas_cn, tx_respostas_ch, tx_respostas_lc, tx_respostas_mt]) AS answers
    FROM candidates
)
WHERE answer_key IS NOT NULL AND answers IS NOT NULL
