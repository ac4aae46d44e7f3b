SELECT * FROM {{load_editions}}
