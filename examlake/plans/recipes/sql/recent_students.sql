SELECT * FROM {{load_students}} WHERE nu_ano IN (2018, 2019)
