-- Each position once, and of each report only its best delivery.
SELECT *
FROM (SELECT DISTINCT * FROM observations)
QUALIFY wigos_id IS NULL OR result_time IS NULL OR coalesce(notification_data_id, '') = ''
    OR rank() OVER (
        PARTITION BY wigos_id, result_time, notification_data_id
        ORDER BY notification_pubtime DESC NULLS LAST, meta_time_received NULLS LAST) = 1
