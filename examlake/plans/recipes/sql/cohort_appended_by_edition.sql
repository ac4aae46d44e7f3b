SELECT * FROM {{load_cohort}}
