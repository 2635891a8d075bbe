-- The traffic per topic that each candidate subscription would deliver.
WITH patterns(pattern_no, expression) AS (
    VALUES
        (1, '(?s)cache/a/wxnet(/.*)?'),
        (2, 'cache/a/wxnet/[^/]*/[^/]*/data/core/weather/surface-based-observations/synop'),
        (3, 'cache/a/wxnet/[^/]*/data/core/weather/surface-based-observations/synop'),
        (4, '(?s)origin/a/wxnet/[^/]*/data(/.*)?')
)
SELECT coalesce(pattern_no, 0) AS pattern_no, topic, count(*) AS messages,
    CAST(sum(octet_length(payload)) AS BIGINT) AS payload_bytes
FROM raw_messages
LEFT JOIN patterns ON regexp_full_match(topic, expression)
GROUP BY ALL
