WITH item_spread AS (
    SELECT area, answer_key, sum(right_rate * (1 - right_rate)) AS item_variances
    FROM {{item_statistics}}
    GROUP BY ALL
)
SELECT area, answer_key, count(*) AS n_sheets, max(len(items))::INTEGER AS n_items,
    avg(n_right) AS mean_right,
    CASE
        WHEN n_items > 1 AND min(n_right) < max(n_right)
        THEN n_items / (n_items - 1) * (1 - max(item_variances) / var_pop(n_right))
    END AS reliability
FROM {{graded_sheets}} LEFT JOIN item_spread USING (area, answer_key)
GROUP BY area, answer_key
