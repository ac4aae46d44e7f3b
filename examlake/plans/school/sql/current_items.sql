-- The question and edition of every listed position that is not annulled.
SELECT area, answer_key, item_position, question_id,
    arg_max(nu_ano, entry_id) OVER (PARTITION BY area, answer_key) AS nu_ano
FROM booklet_questions
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY area, answer_key, item_position)
    AND item_position > 0 AND answer_key[item_position] BETWEEN 'A' AND 'E'
