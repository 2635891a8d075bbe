-- Per topic, how notifications and their reports compare on station and time.
WITH cases AS (
    SELECT DISTINCT meta_topic, notification_data_id, wigos_id, notification_wigos_id,
        result_time, notification_datetime,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
    FROM observations
),
judged AS (
    SELECT meta_topic, abs(epoch_us(result_time) - epoch_us(notification_datetime)) / 1e6 AS gap_s,
        CASE WHEN '' IN (coalesce(wigos_id, ''), coalesce(notification_wigos_id, '')) THEN 'unknown'
            WHEN wigos_id = notification_wigos_id THEN 'equal'
            WHEN translate(trim(wigos_id, ' '), capitals, lower(capitals))
                = translate(trim(notification_wigos_id, ' '), capitals, lower(capitals))
            THEN 'spelling'
            ELSE 'other' END AS station
    FROM cases
)
SELECT meta_topic, count(*) AS cases,
    count(*) FILTER (station = 'unknown') AS station_unknown,
    count(*) FILTER (station = 'equal') AS station_equal,
    count(*) FILTER (station = 'spelling') AS station_spelling,
    count(*) FILTER (station = 'other') AS station_other,
    count(*) FILTER (gap_s IS NULL) AS time_unknown,
    count(*) FILTER (gap_s > 0) AS time_differs,
    max(gap_s) AS max_time_gap_s
FROM judged
GROUP BY meta_topic
