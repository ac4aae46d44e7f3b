SELECT row_id,
    coalesce(
        MAP {'A': 'Solteiro', 'B': 'Casado', 'C': 'Separado', 'D': 'Viuvo', 'E': 'Outro'}[qe_i01],
        qe_i01
    ) AS estcivil,
    coalesce(
        MAP {
            'A': 'Branca', 'B': 'Preta', 'C': 'Amarela', 'D': 'Parda', 'E': 'Indigena',
            'F': '', ' ': ''
        }[qe_i02],
        qe_i02
    ) AS cor
FROM students
