WITH files AS (
    SELECT file_id,
        nullif(first(file_id) OVER (PARTITION BY file_bytes ORDER BY landed_at, file_id), file_id)
            AS copy_of
    FROM candidate_files
    WHERE file_name GLOB 'MICRODADOS*.csv'
)
SELECT file_id, copy_of,
    count(*) FILTER (fault = 'repeated_header') AS n_repeated_header,
    count(*) FILTER (fault = 'field_count') AS n_field_count,
    count(line_no) FILTER (fault IS NULL AND coalesce(nu_ano, -3) = -3) AS n_no_year,
    count(*) FILTER (nu_ano <> -3) AS n_staged
FROM files
LEFT JOIN {{delivered_lines}} USING (file_id)
LEFT JOIN {{delivered_rows}} USING (file_id, line_no)
GROUP BY ALL
