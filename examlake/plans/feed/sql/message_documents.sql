-- Every message, with its payload as "doc" if that is strict JSON. DuckDB also accepts trailing
-- commas, NaN and infinities, so those are looked for outside the strings.
SELECT *,
    CASE
        WHEN json_valid(payload) AND NOT regexp_matches(
            regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        )
        THEN payload
    END AS doc
FROM feed_messages
