WITH ages AS (
    SELECT row_id, nu_idade - avg(nu_idade) OVER () AS idadecent, idadecent * idadecent AS idade2
    FROM students
    WHERE nu_idade BETWEEN 21 AND 39
),
scores AS (SELECT row_id, nt_ger FROM {{load_students}} WHERE nt_ger > 0),
statuses AS (SELECT row_id, estcivil FROM {{student_backgrounds}} WHERE estcivil IS NOT NULL)
SELECT * FROM ages FULL JOIN scores USING (row_id) FULL JOIN statuses USING (row_id)
