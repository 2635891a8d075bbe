WITH versions AS (
    SELECT
        wigos_id, result_time, notification_data_id, observed_property, phenomenon_time,
        notification_pubtime,
        max(observed_value) AS value
    FROM observations
    WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL AND notification_data_id <> ''
        AND observed_property IS NOT NULL AND notification_pubtime IS NOT NULL
        AND isfinite(observed_value)
    GROUP BY ALL
), republished AS (
    SELECT
        observed_property,
        abs(arg_max(value, notification_pubtime) - arg_min(value, notification_pubtime)) AS change,
        (epoch_us(max(notification_pubtime)) - epoch_us(min(notification_pubtime))) / 1e6 AS delay_s
    FROM versions
    GROUP BY wigos_id, result_time, notification_data_id, observed_property, phenomenon_time
    HAVING count(*) > 1
)
SELECT
    observed_property,
    count(*) AS republished,
    count(*) FILTER (change > 0) AS changed,
    avg(change) FILTER (change > 0) AS mean_change,
    max(change) AS max_change,
    max(delay_s) FILTER (change > 0) AS longest_delay_s
FROM republished
GROUP BY observed_property
