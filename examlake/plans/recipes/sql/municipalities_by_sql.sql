SELECT nu_ano, co_municipio_residencia, count(*) AS n_rows
FROM {{state_extract_by_sql}}
GROUP BY ALL
