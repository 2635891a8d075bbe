-- Range, spike and dew point flags, and the mean of the previous 24 hours.
WITH readings AS (
    SELECT *
    FROM observations
    WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL AND isfinite(observed_value)
        AND observed_property IN ('air_temperature', 'dewpoint_temperature')
    QUALIFY row_number() OVER (
        PARTITION BY wigos_id, observed_property, result_time
        ORDER BY ktimestamp DESC, partition_id DESC, koffset DESC) = 1
),
series AS (
    SELECT wigos_id, result_time, observed_value AS temperature,
        round(observed_value - lag(observed_value) OVER in_order, 2) AS over_previous,
        round(observed_value - lead(observed_value) OVER in_order, 2) AS over_next,
        lag(result_time) OVER in_order >= result_time - INTERVAL 6 HOUR
            AND lead(result_time) OVER in_order <= result_time + INTERVAL 6 HOUR AS close_by,
        avg(observed_value) OVER (
            PARTITION BY wigos_id ORDER BY epoch_us(result_time)
            RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS mean
    FROM readings
    WHERE observed_property = 'air_temperature'
    WINDOW in_order AS (PARTITION BY wigos_id ORDER BY result_time)
)
SELECT s.wigos_id, s.result_time, temperature,
    temperature < -90 OR temperature > 60 AS out_of_range,
    coalesce(close_by AND (over_previous > 10 AND over_next > 10
        OR over_previous < -10 AND over_next < -10), false) AS spike,
    coalesce(round(dew.observed_value - temperature, 2) > 0.5, false) AS below_dewpoint,
    if(abs(mean) <= 1e-9, 0, mean) AS trailing_mean
FROM series AS s
LEFT JOIN readings AS dew
    ON dew.wigos_id = s.wigos_id AND dew.result_time = s.result_time
    AND dew.observed_property = 'dewpoint_temperature'
