SELECT * FROM {{load_students}} WHERE nu_idade BETWEEN 21 AND 39 AND nt_ger > 0
