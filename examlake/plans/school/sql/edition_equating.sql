WITH sides AS (
    SELECT * EXCLUDE (nu_ano), unnest([nu_ano, nu_ano + 1]) AS nu_ano, unnest([true, false]) AS is_later
    FROM {{current_items}}
),
anchors AS (
    SELECT * FROM sides
    WINDOW link AS (PARTITION BY area, nu_ano), question AS (PARTITION BY area, nu_ano, question_id)
    QUALIFY count(*) OVER question = count(DISTINCT answer_key) OVER link
        AND count(*) OVER question = count(DISTINCT answer_key) OVER question
),
scores AS (
    SELECT area, booklets.nu_ano, is_later, len(positions)::INTEGER AS n_anchors, n_right,
        len([i FOR i IN positions IF answers[i] = answer_key[i]]) AS anchors_right
    FROM {{graded_sheets}}
    JOIN (SELECT area, answer_key, nu_ano, is_later, list(item_position) AS positions FROM anchors GROUP BY ALL)
        AS booklets USING (area, answer_key)
),
moments AS (
    SELECT area, nu_ano, is_later, n_anchors, avg(n_right) AS mean, stddev_pop(n_right) AS spread,
        avg(anchors_right) AS anchor_mean, stddev_pop(anchors_right) AS anchor_spread
    FROM scores
    GROUP BY ALL
)
SELECT area, nu_ano, n_anchors, a.mean AS previous_mean, b.mean AS mean_right,
    a.mean + a.spread / nullif(a.anchor_spread, 0) * (b.anchor_mean - a.anchor_mean) AS equated_mean,
    a.spread * b.anchor_spread / nullif(a.anchor_spread * b.spread, 0) AS slope,
    equated_mean - slope * b.mean AS intercept
FROM moments a JOIN moments b USING (area, nu_ano, n_anchors)
WHERE b.is_later AND NOT a.is_later
