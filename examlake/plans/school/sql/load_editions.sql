SELECT * FROM candidates WHERE nu_ano <> -3
