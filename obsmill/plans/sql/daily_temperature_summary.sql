-- Daily extremes and mean per station, ranked by the maximum.
WITH readings AS (
    SELECT *
    FROM observations
    WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL AND isfinite(observed_value)
        AND observed_property = 'air_temperature'
    QUALIFY row_number() OVER (
        PARTITION BY wigos_id, observed_property, result_time
        ORDER BY ktimestamp DESC, partition_id DESC, koffset DESC) = 1
),
days AS (
    SELECT wigos_id, CAST(timezone('UTC', result_time) AS DATE) AS report_date,
        count(*) AS readings,
        min(observed_value) AS min_temperature,
        max(observed_value) AS max_temperature,
        if(abs(avg(observed_value)) <= 1e-9, 0, avg(observed_value)) AS mean_temperature,
        first(result_time ORDER BY observed_value DESC, result_time) AS time_of_max
    FROM readings
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY report_date ORDER BY max_temperature DESC) AS warmth_rank
FROM days
