WITH centred AS (
    SELECT *, item_position - avg(item_position) OVER question AS shift, avg(is_right) OVER question AS rate
    FROM {{answered_questions}}
    WHERE question_id IS NOT NULL
    WINDOW question AS (PARTITION BY area, nu_ano, question_id)
    QUALIFY min(item_position) OVER question < max(item_position) OVER question
)
SELECT area, nu_ano, count(DISTINCT question_id) AS n_questions,
    regr_slope(is_right - rate, shift) AS change_per_place,
    sqrt(sum(shift * shift * rate * (1 - rate))) / sum(shift * shift) AS standard_error
FROM centred
GROUP BY ALL
