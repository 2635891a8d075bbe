-- Percentiles of the lags from observation to publication, receipt and log.
WITH deliveries AS (
    SELECT meta_topic, notification_data_id, epoch_us(result_time) AS observed,
        epoch_us(notification_pubtime) AS published, epoch_us(meta_time_received) AS received,
        min(ktimestamp) * 1000 AS logged
    FROM observations
    WHERE meta_topic IS NOT NULL AND notification_data_id IS NOT NULL AND result_time IS NOT NULL
        AND notification_pubtime IS NOT NULL AND meta_time_received IS NOT NULL
    GROUP BY ALL
),
lags AS (
    SELECT meta_topic, 'publish' AS leg, (published - observed) / 1e6 AS lag_s FROM deliveries
    UNION ALL
    SELECT meta_topic, 'receive', (received - published) / 1e6 FROM deliveries
    UNION ALL
    SELECT meta_topic, 'process', (logged - received) / 1e6 FROM deliveries
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY meta_topic, leg ORDER BY lag_s) AS reached,
        count(*) OVER (PARTITION BY meta_topic, leg) AS total
    FROM lags
)
SELECT meta_topic, leg, count(*) AS deliveries, count(*) FILTER (lag_s < 0) AS negative,
    min(lag_s) FILTER (100 * reached >= 50 * total) AS median_s,
    min(lag_s) FILTER (100 * reached >= 95 * total) AS p95_s,
    max(lag_s) AS max_s
FROM ranked
GROUP BY meta_topic, leg
