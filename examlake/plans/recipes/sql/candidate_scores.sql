SELECT nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao, nu_inscricao
FROM candidates
