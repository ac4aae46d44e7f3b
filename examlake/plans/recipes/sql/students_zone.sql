SELECT * FROM {{load_students}}
