WITH courses AS (
    SELECT nu_ano, co_grupo, co_curso, count(*) AS n_students, avg(nt_ger) AS mean_score
    FROM {{load_students}}
    WHERE nt_ger > 0 AND nu_ano IS NOT NULL AND co_grupo IS NOT NULL AND co_curso IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT *, avg(mean_score) OVER field AS field_mean,
    CASE
        WHEN stddev_samp(mean_score) OVER field >= 1e-6
        THEN (mean_score - field_mean) / stddev_samp(mean_score) OVER field
    END AS z_score
FROM courses
WINDOW field AS (PARTITION BY nu_ano, co_grupo)
