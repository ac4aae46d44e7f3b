WITH shares AS (
    SELECT nu_ano, column_name, [value] AS value,
        count(*) / sum(count(*)) OVER (PARTITION BY nu_ano, column_name) AS share
    FROM (
        SELECT nu_ano, COLUMNS([
            'sg_uf_residencia', 'tp_sexo', 'tp_cor_raca', 'tp_estado_civil', 'tp_nacionalidade',
            'tp_st_conclusao', 'tp_ano_concluiu', 'tp_dependencia_adm_esc', 'tp_localizacao_esc',
            'q001', 'q002', 'q004', 'q006', 'q025'
        ])::VARCHAR
        FROM {{load_editions}}
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE nu_ano)))
    GROUP BY nu_ano, column_name, value
),
earlier AS (SELECT nu_ano + 1 AS nu_ano, column_name, value, share AS earlier_share FROM shares)
SELECT nu_ano, column_name,
    sum(abs(coalesce(share, 0) - coalesce(earlier_share, 0))) / 2 AS shift,
    count(*) - count(earlier_share) AS n_new_values,
    count(*) - count(share) AS n_lost_values
FROM shares FULL JOIN earlier USING (nu_ano, column_name, value)
GROUP BY ALL
HAVING count(share) > 0 AND count(earlier_share) > 0
