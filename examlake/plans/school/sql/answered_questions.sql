-- Every answer to an item, with its question where that is known.
SELECT area, nu_ano, question_id, answer_key, item_position,
    (answers[item_position] = answer_key[item_position])::INTEGER AS is_right
FROM (SELECT area, answer_key, answers, unnest(items) AS item_position FROM {{graded_sheets}})
LEFT JOIN {{current_items}} USING (area, answer_key, item_position)
