WITH bands AS (
    SELECT nu_ano, q006, count(*) AS n_rows,
        count(*) FILTER (presence = [1, 1, 1, 1]) AS n_present,
        count(*) FILTER (presence = [0, 0, 0, 0]) AS n_absent,
        count(*) FILTER (list_contains(presence, 2)) AS n_eliminated
    FROM (
        SELECT DISTINCT *,
            [tp_presenca_cn, tp_presenca_ch, tp_presenca_lc, tp_presenca_mt] AS presence
        FROM {{load_editions}}
    )
    GROUP BY ALL
)
SELECT nu_ano, q006, n_present, n_absent, n_eliminated,
    n_rows - n_present - n_absent - n_eliminated AS n_other,
    n_present / n_rows AS attendance_rate,
    sum(n_present) OVER edition / sum(n_rows) OVER edition AS year_rate
FROM bands
WINDOW edition AS (PARTITION BY nu_ano)
