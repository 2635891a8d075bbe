-- Runs of at least three failed requests over at least half an hour.
WITH requests AS (
    SELECT url, requested_at, regexp_extract(url, '://([^/?#]*)', 1) AS host,
        http_status IS NULL OR http_status >= 400 OR latency_ms > 10000 AS failed
    FROM mirror_responses
),
numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_order AS successes,
        lead(requested_at) OVER in_order AS next_at
    FROM requests
    WINDOW in_order AS (PARTITION BY host ORDER BY requested_at, url)
)
SELECT host, min(requested_at) AS started_at, max(requested_at) AS last_failed_at,
    count(*) AS failed_requests, last(next_at ORDER BY requested_at, url) AS recovered_at
FROM numbered
WHERE failed
GROUP BY host, successes
HAVING count(*) >= 3 AND max(requested_at) >= min(requested_at) + INTERVAL 30 MINUTE
