-- Every delivery with its lines and header names. A Latin-1 byte is its own code point, so the
-- bytes are decoded by spelling them as JSON escapes.
WITH decoded AS (
    SELECT file_id, file_name, landed_at,
        json_extract_string(
            '"' || regexp_replace(hex(file_bytes), '(..)', '\\u00\1', 'g') || '"', '$'
        ) AS content
    FROM candidate_files
)
SELECT file_id, file_name, landed_at,
    file_name GLOB 'MICRODADOS*.csv' AS name_matches,
    regexp_split_to_array(content, '\r?\n') AS lines,
    CASE WHEN lines[1] = '' THEN [] ELSE string_split(lines[1], ';') END AS names
FROM decoded
