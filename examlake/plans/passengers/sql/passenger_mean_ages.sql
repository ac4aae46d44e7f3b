SELECT if(grouping(sex) = 1, 'all', 'sex') AS scope, sex,
    count(*) AS n_records, count(age) AS n_ages, avg(age) AS mean_age
FROM {{passenger_json_export}}
GROUP BY ROLLUP (sex)
HAVING count(*) > 0
