SELECT DISTINCT * FROM {{candidates_without_answers}} WHERE nu_ano <> -3
