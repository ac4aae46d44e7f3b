SELECT sex, count(*) AS n_records, count(age) AS n_ages, avg(age) AS mean_age
FROM {{passenger_json_export}}
GROUP BY sex
