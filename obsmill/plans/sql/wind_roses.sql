-- Share and strength of wind per station and sector.
WITH readings AS (
    SELECT *
    FROM observations
    WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL AND isfinite(observed_value)
        AND observed_property IN ('wind_speed', 'wind_direction')
    QUALIFY row_number() OVER (
        PARTITION BY wigos_id, observed_property, result_time
        ORDER BY ktimestamp DESC, partition_id DESC, koffset DESC) = 1
),
winds AS (
    SELECT s.wigos_id, s.observed_value AS speed,
        CASE WHEN s.observed_value < 0.5 THEN -1
            WHEN d.observed_value BETWEEN 0 AND 360
            THEN CAST(floor((d.observed_value + 15) / 30) AS INTEGER) % 12 END AS sector
    FROM readings AS s
    LEFT JOIN readings AS d
        ON d.wigos_id = s.wigos_id AND d.result_time = s.result_time
        AND d.observed_property = 'wind_direction'
    WHERE s.observed_property = 'wind_speed' AND s.observed_value >= 0
)
SELECT wigos_id, sector, count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY wigos_id) AS share,
    avg(speed) AS mean_speed, max(speed) AS max_speed
FROM winds
WHERE sector IS NOT NULL
GROUP BY wigos_id, sector
