WITH responses AS (
    SELECT area, answer_key, item_position, n_right, tp_sexo = 'M' AS is_man,
        answers[item_position] = answer_key[item_position] AS is_right
    FROM (SELECT *, unnest(items)::INTEGER AS item_position FROM {{graded_sheets}})
    WHERE tp_sexo IN ('F', 'M')
),
two_by_two AS (
    SELECT area, answer_key, item_position, n_right, count(*) AS n,
        count_if(is_man AND is_right) AS a, count_if(is_man AND NOT is_right) AS b,
        count_if(NOT is_man AND is_right) AS c, count_if(NOT is_man AND NOT is_right) AS d
    FROM responses
    GROUP BY ALL
),
pooled AS (
    SELECT area, answer_key, item_position,
        sum(a + b)::BIGINT AS n_men, sum(c + d)::BIGINT AS n_women,
        sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
        abs(sum((a * d - b * c) / n)) AS surplus,
        sum((a + b) * (c + d) * (a + c) * (b + d) / nullif(n * n * (n - 1), 0)) AS variance
    FROM two_by_two
    GROUP BY ALL
)
SELECT area, answer_key, item_position, n_men, n_women, odds_ratio,
    -2.35 * ln(nullif(odds_ratio, 0)) AS delta,
    pow(greatest(surplus - 0.5, 0), 2) / nullif(variance, 0) AS chi_square,
    coalesce(abs(delta) >= 1.5, true) AND coalesce(chi_square > 3.841, false) AS is_flagged
FROM pooled
