SELECT * REPLACE (
    nullif(tp_sexo, '') AS tp_sexo, nullif(qe_i01, '') AS qe_i01, nullif(qe_i02, '') AS qe_i02,
    nullif(qe_i04, '') AS qe_i04, nullif(qe_i05, '') AS qe_i05, nullif(qe_i08, '') AS qe_i08,
    nullif(estcivil, '') AS estcivil
)
FROM {{cohort_features_wide}}
