SELECT passenger_id, cabin, survived FROM passengers WHERE cabin IS NOT NULL OR survived IS NOT NULL
