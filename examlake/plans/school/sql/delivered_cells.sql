-- Every field of every record, as text and as each kind of number that it fits.
SELECT file_id, line_no, landed_at, name, nullif(part, '') AS text,
    CASE WHEN regexp_full_match(part, ' *-?[0-9]+ *') THEN try_cast(part AS BIGINT) END AS as_long,
    try_cast(as_long AS INTEGER) AS as_int,
    CASE
        WHEN regexp_full_match(part, ' *-?[0-9]+(\.[0-9]+)? *') THEN try_cast(part AS DOUBLE)
    END AS as_double
FROM (
    SELECT file_id, line_no, landed_at, names,
        generate_subscripts(names, 1) AS place, unnest(names) AS name, unnest(parts) AS part
    FROM {{delivered_lines}}
    WHERE fault IS NULL
)
WHERE place = list_position(names, name)
