SELECT co_grupo, tp_sexo, nu_idade, nt_ger, nt_fg, nt_ce, qe_i01, qe_i02, qe_i04, qe_i05, qe_i08,
    idadecent, idade2, estcivil, nullif(cor, '') AS cor
FROM {{cohort_with_features}}
