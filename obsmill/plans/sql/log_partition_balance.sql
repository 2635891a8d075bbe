WITH records AS (
    SELECT 'notification_log' AS log_name, * FROM notification_log
    UNION ALL SELECT 'pending_log', * FROM pending_log
    UNION ALL SELECT 'content_log', * FROM content_log
    UNION ALL SELECT 'feature_log', * FROM feature_log
    UNION ALL SELECT 'observation_log', * FROM observation_log
)
SELECT
    log_name,
    partition_id,
    count(*) AS records,
    count(*) - count(record_key) AS keyless,
    max(koffset) - min(koffset) + 1 - count(*) AS skipped_offsets,
    min(logged_at) AS first_logged_at,
    max(logged_at) AS last_logged_at,
    count(*) / sum(count(*)) OVER (PARTITION BY log_name) AS share
FROM records
GROUP BY log_name, partition_id
