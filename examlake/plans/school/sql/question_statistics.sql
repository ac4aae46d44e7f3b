WITH items AS (
    SELECT area, nu_ano, question_id, answer_key, item_position,
        CASE WHEN question_id IS NULL THEN answer_key || ':' || item_position END AS unlisted_item,
        count(*) AS n, sum(is_right) AS n_right, avg(is_right) AS rate
    FROM {{answered_questions}}
    GROUP BY ALL
),
pooled AS (
    SELECT *, sum(n_right) OVER question / sum(n) OVER question AS right_rate
    FROM items
    WINDOW question AS (PARTITION BY area, nu_ano, question_id, unlisted_item)
)
SELECT area, nu_ano, question_id, unlisted_item, count(*) AS n_items, sum(n)::BIGINT AS n_answers, right_rate,
    min(rate) AS lowest_rate, max(rate) AS highest_rate,
    sum(n * pow(rate - right_rate, 2) / nullif(right_rate * (1 - right_rate), 0)) AS chi_square
FROM pooled
GROUP BY ALL
