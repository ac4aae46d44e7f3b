WITH segments AS (
    SELECT nu_ano, area, score,
        unnest([
            'all', 'tp_sexo', 'tp_cor_raca', 'tp_dependencia_adm_esc', 'tp_localizacao_esc',
            'q006', 'q025'
        ]) AS dimension,
        unnest([
            NULL, tp_sexo, tp_cor_raca::VARCHAR, tp_dependencia_adm_esc::VARCHAR,
            tp_localizacao_esc::VARCHAR, q006, q025
        ]) AS segment
    FROM (SELECT DISTINCT * FROM {{valid_scores}} WHERE nu_ano <> -3 AND sg_uf_residencia = 'MG')
)
SELECT nu_ano, dimension, segment, area, count(*) AS n_scores, avg(score) AS mean_score
FROM segments
GROUP BY ALL
