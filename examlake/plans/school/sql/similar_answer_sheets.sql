WITH errors AS (
    SELECT DISTINCT nu_ano, co_escola, answer_key, nu_inscricao, answers, i, answers[i] AS given
    FROM (SELECT *, unnest(items) AS i FROM {{graded_sheets}} WHERE area = 'mt' AND nu_ano <> -3)
    WHERE answers[i] BETWEEN 'A' AND 'E' AND answers[i] <> answer_key[i]
)
SELECT nu_ano, co_escola, registration_a, registration_b, max(n)::INTEGER AS shared_errors
FROM (
    SELECT nu_ano, co_escola, answer_key, a.answers, b.answers,
        a.nu_inscricao AS registration_a, b.nu_inscricao AS registration_b, count(*) AS n
    FROM errors a JOIN errors b USING (nu_ano, co_escola, answer_key, i, given)
    WHERE a.nu_inscricao < b.nu_inscricao
    GROUP BY ALL
)
WHERE n >= 18
GROUP BY ALL
