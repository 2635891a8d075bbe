-- The mean of the stations' daily means in each one-degree cell.
WITH readings AS (
    SELECT *
    FROM observations
    WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL AND isfinite(observed_value)
        AND observed_property = 'air_temperature'
    QUALIFY row_number() OVER (
        PARTITION BY wigos_id, observed_property, result_time
        ORDER BY ktimestamp DESC, partition_id DESC, koffset DESC) = 1
),
means AS (
    SELECT CAST(timezone('UTC', result_time) AS DATE) AS report_date,
        CAST(if(latitude = 90, 89, floor(latitude)) AS INTEGER) AS cell_lat,
        CAST(if(longitude = 180, -180, floor(longitude)) AS INTEGER) AS cell_lon,
        wigos_id, count(*) AS readings, avg(observed_value) AS mean
    FROM readings
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
)
SELECT report_date, cell_lat, cell_lon, CAST(sum(readings) AS BIGINT) AS readings,
    count(*) AS stations, if(abs(avg(mean)) <= 1e-9, 0, avg(mean)) AS temperature
FROM means
GROUP BY ALL
