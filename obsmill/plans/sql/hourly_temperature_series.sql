-- Temperatures at whole hours, interpolated over gaps of up to six hours.
WITH readings AS (
    SELECT *
    FROM observations
    WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL AND isfinite(observed_value)
        AND observed_property = 'air_temperature'
    QUALIFY row_number() OVER (
        PARTITION BY wigos_id, observed_property, result_time
        ORDER BY ktimestamp DESC, partition_id DESC, koffset DESC) = 1
),
steps AS (
    SELECT wigos_id, epoch_us(result_time) AS t0, observed_value AS v0,
        lead(epoch_us(result_time)) OVER in_order AS t1, lead(observed_value) OVER in_order AS v1
    FROM readings
    WINDOW in_order AS (PARTITION BY wigos_id ORDER BY result_time)
),
hours AS (
    SELECT *, unnest(range(CAST(floor(t0 / 3.6e9) + 1 AS BIGINT) * 3600000000, t1, 3600000000)) AS t
    FROM steps
    WHERE t1 - t0 <= 6 * 3600000000
),
filled AS (SELECT wigos_id, t, v0 + (v1 - v0) * (t - t0) / (t1 - t0) AS v FROM hours)
SELECT wigos_id, result_time AS hour_start, observed_value AS temperature, false AS interpolated
FROM readings
WHERE epoch_us(result_time) % 3600000000 = 0
UNION ALL
SELECT wigos_id, timezone('UTC', make_timestamp(t)), if(abs(v) <= 1e-9, 0, v), true
FROM filled
