-- Every field of every record of the passenger lists, as text and as the numbers that it fits.
WITH lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM passenger_files)
),
records AS (
    SELECT file_id, line_no, [
        if(part LIKE '"%"', replace(part[2:-2], '""', '"'), part)
        FOR part IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS parts
    FROM lines
    WHERE line <> ''
)
SELECT file_id, line_no, name, place,
    CASE WHEN part NOT IN ('', 'NA', 'N/A', 'NaN') THEN part END AS text,
    CASE WHEN regexp_full_match(part, ' *-?[0-9]+ *') THEN try_cast(part AS BIGINT) END AS as_long,
    try_cast(as_long AS INTEGER) AS as_int,
    CASE
        WHEN regexp_full_match(part, ' *-?[0-9]+(\.[0-9]+)? *') THEN try_cast(part AS DOUBLE)
    END AS as_double
FROM (
    SELECT file_id, body.line_no, header.parts AS names, generate_subscripts(names, 1) AS place,
        unnest(header.parts) AS name, unnest(body.parts) AS part
    FROM records header JOIN records body USING (file_id)
    WHERE header.line_no = 1 AND body.line_no > 1 AND len(header.parts) = len(body.parts)
)
WHERE place = list_position(names, name)
