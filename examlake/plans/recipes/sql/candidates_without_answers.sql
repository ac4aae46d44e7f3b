SELECT * EXCLUDE (
    tx_respostas_cn, tx_respostas_ch, tx_respostas_lc, tx_respostas_mt,
    tx_gabarito_cn, tx_gabarito_ch, tx_gabarito_lc, tx_gabarito_mt,
    co_prova_cn, co_prova_ch, co_prova_lc, co_prova_mt, q004
)
FROM candidates
