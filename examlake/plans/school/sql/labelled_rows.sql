-- The rows of a table named "unlabelled" with the seven labels.
SELECT *,
    MAP {0: 'N DECLARADO', 1: 'BRANCA', 2: 'PRETA', 3: 'PARDA', 4: 'AMARELA', 5: 'INDIGENA'}
        [tp_cor_raca] AS nm_cor_raca,
    MAP {0: 'N INFORMADO', 1: 'SOLTEIRA(O)', 2: 'CASADO', 3: 'DIVORCIADO', 4: 'VIÚVA(O)'}
        [tp_estado_civil] AS nm_estado_civil,
    MAP {
        0: 'N INFORMADO', 1: 'BRASILEIRA(O)', 2: 'BRASILEIRA(O) NATURALIZADO', 3: 'ESTRAGEIRA(O)',
        4: 'BRASILEIRA(O) NATA(O), NASCIDA(O) NO EXTERIOR'
    }[tp_nacionalidade] AS nm_nacionalidade,
    MAP {
        1: 'CONCLUIU ENS. MEDIO', 2: 'CURSANDO ENS. MEDIO E CONCLUSÃO EM 2019',
        3: 'CURSANDO ENS. MEDIO E CONCLUSÃO APÓS 2019',
        4: 'NÃO CONCLUI E NÃO ESTOU CURSANDO ENS. MEDIO'
    }[tp_st_conclusao] AS nm_situacao_ens_medio,
    CASE
        WHEN tp_ano_concluiu = 0 THEN 'NÃO INFORMADO'
        WHEN tp_ano_concluiu BETWEEN 1 AND 12 THEN CAST(2019 - tp_ano_concluiu AS VARCHAR)
        WHEN tp_ano_concluiu = 13 THEN 'Antes de 2006'
    END AS nm_ano_conclusao,
    MAP {1: 'FEDERAL', 2: 'ESTADUAL', 3: 'MUNICIPAL', 4: 'PRIVADA'}
        [tp_dependencia_adm_esc] AS nm_dependencia_adm_esc,
    coalesce(MAP {1: 'URBANA', 2: 'RURAL'}[tp_localizacao_esc], 'N/A') AS nm_localizacao_esc
FROM unlabelled
