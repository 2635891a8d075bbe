-- Each temperature against the median of simultaneous ones within 100 km.
WITH readings AS (
    SELECT *
    FROM observations
    WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL AND isfinite(observed_value)
        AND observed_property = 'air_temperature'
    QUALIFY row_number() OVER (
        PARTITION BY wigos_id, observed_property, result_time
        ORDER BY ktimestamp DESC, partition_id DESC, koffset DESC) = 1
),
placed AS (
    SELECT * FROM readings
    WHERE isfinite(altitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
compared AS (
    SELECT a.wigos_id, a.result_time, a.observed_value AS temperature, count(*) AS buddies,
        median(b.observed_value + 0.0065 * (b.altitude - a.altitude)) AS expected
    FROM placed AS a
    JOIN placed AS b ON a.result_time = b.result_time AND a.wigos_id != b.wigos_id
    WHERE 2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 100000
    GROUP BY ALL
)
SELECT *, round(abs(temperature - expected), 6) > 5 AS suspect
FROM compared
WHERE buddies >= 2
