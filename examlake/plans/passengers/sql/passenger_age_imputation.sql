SELECT passenger_id, coalesce(known, segment_mean, overall_mean) AS filled_age,
    CASE
        WHEN known IS NOT NULL THEN 'given'
        WHEN segment_mean IS NOT NULL THEN 'segment'
        WHEN overall_mean IS NOT NULL THEN 'overall'
        ELSE 'none'
    END AS age_source
FROM (
    SELECT passenger_id, CASE WHEN isfinite(age) THEN age END AS known,
        avg(known) OVER (PARTITION BY sex, pclass) AS segment_mean,
        avg(known) OVER () AS overall_mean
    FROM passengers
)
