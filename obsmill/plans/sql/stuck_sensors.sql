-- Runs of at least four equal readings over at least twelve hours.
WITH readings AS (
    SELECT *
    FROM observations
    WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL AND isfinite(observed_value)
        AND observed_property IN ('air_temperature', 'dewpoint_temperature', 'station_pressure')
    QUALIFY row_number() OVER (
        PARTITION BY wigos_id, observed_property, result_time
        ORDER BY ktimestamp DESC, partition_id DESC, koffset DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY wigos_id, observed_property ORDER BY result_time)
        - row_number() OVER (
            PARTITION BY wigos_id, observed_property, observed_value ORDER BY result_time) AS run
    FROM readings
)
SELECT wigos_id, observed_property, min(result_time) AS started_at, max(result_time) AS ended_at,
    count(*) AS readings, observed_value AS stuck_value
FROM numbered
GROUP BY wigos_id, observed_property, observed_value, run
HAVING count(*) >= 4 AND max(result_time) >= min(result_time) + INTERVAL 12 HOUR
