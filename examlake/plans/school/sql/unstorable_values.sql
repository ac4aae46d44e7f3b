-- What a load of the curated rows would meet in each kind of database.
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{school_exam_curate_zone}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
judged AS (
    SELECT *, unnest(['postgresql', 'sqlserver']) AS target,
        if(regexp_matches(column_name, '^(no_|sg_|tp_sexo|tx_|q0|nm_)'), cell, NULL) AS text
    FROM cells
)
SELECT target, column_name, count(cell) AS n_values,
    max(length(
        if(target = 'sqlserver', regexp_replace(text, '[^\x00-\x{FFFF}]', '..', 'g'), text)
    ))::INTEGER AS max_length,
    count(*) FILTER (
        if(target = 'sqlserver', text IS NULL AND cell IN ('nan', 'inf', '-inf'), contains(text, chr(0)))
    ) AS n_unstorable
FROM judged GROUP BY ALL
