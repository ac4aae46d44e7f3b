SELECT nu_inscricao, coalesce(co_escola, -3) AS co_escola,
    coalesce(sg_uf_residencia, 'N/A') AS sg_uf_residencia
FROM candidates
