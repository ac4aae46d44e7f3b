SELECT sex, count(*) AS n_rows, count(*) FILTER (NOT isnan(age)) AS n_values,
    avg(age) FILTER (NOT isnan(age)) AS mean
FROM passengers
WHERE sex IN ('male', 'female')
GROUP BY sex
