WITH responses AS (
    SELECT area, answer_key, item_position, answers[item_position] AS given,
        (given = answer_key[item_position])::INTEGER AS here, n_right - here AS elsewhere
    FROM (SELECT *, unnest(items)::INTEGER AS item_position FROM {{graded_sheets}})
),
distractors AS (
    SELECT area, answer_key, item_position, first(given ORDER BY n DESC, given) AS top_distractor
    FROM (
        SELECT area, answer_key, item_position, given, count(*) AS n
        FROM responses
        WHERE here = 0 AND given BETWEEN 'A' AND 'E'
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT area, answer_key, item_position, count(*) AS n_sheets, avg(here) AS right_rate,
    CASE
        WHEN min(here) < max(here) AND min(elsewhere) < max(elsewhere) THEN corr(here, elsewhere)
    END AS discrimination,
    top_distractor
FROM responses LEFT JOIN distractors USING (area, answer_key, item_position)
GROUP BY ALL
