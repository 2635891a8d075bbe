-- One row per station and time, with the main measurements as columns.
WITH readings AS (
    SELECT *
    FROM observations
    WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL AND isfinite(observed_value)
    QUALIFY row_number() OVER (
        PARTITION BY wigos_id, observed_property, result_time
        ORDER BY ktimestamp DESC, partition_id DESC, koffset DESC) = 1
)
SELECT wigos_id, result_time,
    max(observed_value) FILTER (observed_property = 'air_temperature') AS air_temperature,
    max(observed_value) FILTER (observed_property = 'dewpoint_temperature') AS dewpoint_temperature,
    max(observed_value) FILTER (observed_property = 'relative_humidity') AS relative_humidity,
    max(observed_value) FILTER (observed_property = 'station_pressure') AS station_pressure,
    max(observed_value) FILTER (observed_property = 'sea_level_pressure') AS sea_level_pressure,
    max(observed_value) FILTER (observed_property = 'wind_direction') AS wind_direction,
    max(observed_value) FILTER (observed_property = 'wind_speed') AS wind_speed,
    max(observed_value) FILTER (observed_property = 'visibility') AS visibility
FROM readings
WHERE observed_property IN (
    'air_temperature', 'dewpoint_temperature', 'relative_humidity', 'station_pressure',
    'sea_level_pressure', 'wind_direction', 'wind_speed', 'visibility')
GROUP BY wigos_id, result_time
