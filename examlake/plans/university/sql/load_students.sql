SELECT * REPLACE (
    try_cast(replace(regexp_extract(nt_ger, '^ *(-?[0-9]+(,[0-9]+)?) *$', 1), ',', '.') AS DOUBLE)
        AS nt_ger,
    try_cast(replace(regexp_extract(nt_fg, '^ *(-?[0-9]+(,[0-9]+)?) *$', 1), ',', '.') AS DOUBLE)
        AS nt_fg,
    try_cast(replace(regexp_extract(nt_ce, '^ *(-?[0-9]+(,[0-9]+)?) *$', 1), ',', '.') AS DOUBLE)
        AS nt_ce
)
FROM students
