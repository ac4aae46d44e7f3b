SELECT passenger_id, age,
    CASE WHEN NOT isnan(age) THEN age - avg(age) FILTER (NOT isnan(age)) OVER () END AS centred_age
FROM passengers
