SELECT column_name, tipo AS declared_type, inferred_type
FROM {{infer_file_schema}} LEFT JOIN type_catalog ON coluna = column_name
