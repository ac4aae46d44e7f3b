SELECT * FROM passengers ORDER BY passenger_id LIMIT 5
