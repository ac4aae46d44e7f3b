WITH odds AS (
    SELECT area, nu_ano, question_id, sum(is_right) + 0.5e0 AS hits, sum(1 - is_right) + 0.5e0 AS misses
    FROM {{answered_questions}}
    GROUP BY ALL
),
anchors AS (
    SELECT b.area, b.nu_ano, b.question_id, ln(b.hits / b.misses) - ln(a.hits / a.misses) AS change,
        sqrt(1 / a.hits + 1 / a.misses + 1 / b.hits + 1 / b.misses) AS standard_error
    FROM odds a JOIN odds b ON a.area = b.area AND a.question_id = b.question_id AND a.nu_ano + 1 = b.nu_ano
)
SELECT *, change - median(change) OVER (PARTITION BY area, nu_ano) AS drift,
    abs(drift) >= 0.3 AND abs(drift) >= 3 * standard_error AS is_flagged
FROM anchors
