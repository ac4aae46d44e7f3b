SELECT count(*) AS n_rows FROM {{state_extract_by_sql}}
