SELECT if(grouping(sex) = 1, 'all', 'sex') AS scope, sex, count(*) AS n_passengers,
    count(*) FILTER (isfinite(age)) AS n_ages, avg(age) FILTER (isfinite(age)) AS mean_age
FROM passengers
GROUP BY ROLLUP (sex)
HAVING count(*) > 0
