SELECT nu_inscricao, nu_ano, area, len(items)::INTEGER AS n_items, n_right,
    len([i FOR i IN items IF answers[i] IN ('.', '')])::INTEGER AS n_blank,
    n_items - n_right - n_blank AS n_wrong
FROM {{graded_sheets}}
