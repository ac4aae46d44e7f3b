SELECT * FROM candidates WHERE sg_uf_residencia = 'MG'
