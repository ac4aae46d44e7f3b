WITH types AS (SELECT upper(column_name) AS name, column_type FROM (DESCRIBE candidates)),
checked AS (
    SELECT file_id, line_no,
        CASE
            WHEN bool_or(text IS NOT NULL AND CASE column_type
                WHEN 'INTEGER' THEN as_int IS NULL
                WHEN 'BIGINT' THEN as_long IS NULL
                WHEN 'DOUBLE' THEN as_double IS NULL
            END) THEN 'bad_number'
            WHEN count(*) FILTER (name = 'NU_ANO' AND as_int <> -3) = 0 THEN 'no_year'
            WHEN count(text) FILTER (name = 'NU_INSCRICAO') = 0 THEN 'no_id'
        END AS value_fault
    FROM {{delivered_cells}} LEFT JOIN types USING (name)
    GROUP BY file_id, line_no
)
SELECT file_id, line_no, coalesce(fault, value_fault) AS reason, line_text
FROM {{delivered_lines}} LEFT JOIN checked USING (file_id, line_no)
WHERE reason IS NOT NULL
