WITH newest AS (
    SELECT nu_ano, coluna, codigo, arg_max(rotulo, entry_id) AS rotulo FROM codebook GROUP BY ALL
)
SELECT nu_inscricao, c.nu_ano,
    l1.rotulo AS nm_q001,
    l2.rotulo AS nm_q002,
    coalesce(l4.rotulo, q004) AS nm_q004,
    coalesce(l6.rotulo, q006) AS nm_q006,
    coalesce(l25.rotulo, 'N/A') AS nm_q025
FROM candidates c
LEFT JOIN newest l1 ON l1.nu_ano = c.nu_ano AND l1.coluna = 'Q001' AND l1.codigo = q001
LEFT JOIN newest l2 ON l2.nu_ano = c.nu_ano AND l2.coluna = 'Q002' AND l2.codigo = q002
LEFT JOIN newest l4 ON l4.nu_ano = c.nu_ano AND l4.coluna = 'Q004' AND l4.codigo = q004
LEFT JOIN newest l6 ON l6.nu_ano = c.nu_ano AND l6.coluna = 'Q006' AND l6.codigo = q006
LEFT JOIN newest l25 ON l25.nu_ano = c.nu_ano AND l25.coluna = 'Q025' AND l25.codigo = q025
