SELECT row_id, co_grupo, tp_sexo, cor, estcivil, idadecent, idade2
FROM {{cohort_with_features}}
ORDER BY row_id
LIMIT 5
