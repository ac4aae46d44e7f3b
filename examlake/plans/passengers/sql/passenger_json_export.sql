SELECT
    max(as_long) FILTER (name = 'PassengerId') AS passenger_id,
    max(as_int) FILTER (name = 'Survived') AS survived,
    max(as_int) FILTER (name = 'Pclass') AS pclass,
    max(text) FILTER (name = 'Name') AS full_name,
    max(text) FILTER (name = 'Sex') AS sex,
    max(as_double) FILTER (name = 'Age') AS age,
    max(as_int) FILTER (name = 'SibSp') AS sibsp,
    max(as_int) FILTER (name = 'Parch') AS parch,
    max(text) FILTER (name = 'Ticket') AS ticket,
    max(as_double) FILTER (name = 'Fare') AS fare,
    max(text) FILTER (name = 'Cabin') AS cabin,
    max(text) FILTER (name = 'Embarked') AS embarked
FROM {{listed_cells}}
GROUP BY file_id, line_no
