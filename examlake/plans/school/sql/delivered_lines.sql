-- Every non-empty line after the header of an exam file.
SELECT *,
    string_split(line_text, ';') AS parts,
    CASE
        WHEN line_text = header THEN 'repeated_header'
        WHEN len(parts) <> len(names) THEN 'field_count'
    END AS fault
FROM (
    SELECT file_id, landed_at, names, lines[1] AS header,
        generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
    FROM {{delivered_headers}}
    WHERE name_matches
)
WHERE line_no > 1 AND line_text <> ''
