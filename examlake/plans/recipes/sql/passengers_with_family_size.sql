SELECT *, sibsp::BIGINT + parch + 1 AS family_size, family_size = 1 AS alone FROM passengers
