SELECT *, nu_idade - avg(nu_idade) OVER () AS idadecent, idadecent * idadecent AS idade2
FROM {{load_cohort}} JOIN {{student_backgrounds}} USING (row_id)
