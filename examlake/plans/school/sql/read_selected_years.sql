SELECT nu_inscricao, nu_ano, sg_uf_residencia,
    nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao
FROM candidates
WHERE nu_ano IN (2018, 2019)
