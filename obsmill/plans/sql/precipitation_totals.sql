-- Daily precipitation per station, without the periods that lie inside longer ones.
WITH bounded AS (
    SELECT *,
        try_strptime(phenomenon_time[1:20], '%Y-%m-%dT%H:%M:%SZ') AS began,
        try_strptime(phenomenon_time[22:41], '%Y-%m-%dT%H:%M:%SZ') AS ended
    FROM observations
    WHERE observed_property = 'precipitation' AND wigos_id IS NOT NULL AND isfinite(observed_value)
        AND regexp_full_match(
            phenomenon_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ/\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
),
periods AS (
    SELECT * FROM bounded
    WHERE began < ended
    QUALIFY row_number() OVER (
        PARTITION BY wigos_id, began, ended
        ORDER BY ktimestamp DESC, partition_id DESC, koffset DESC) = 1
)
SELECT wigos_id, CAST(ended - INTERVAL 1 SECOND AS DATE) AS report_date, count(*) AS periods,
    sum(epoch(ended) - epoch(began)) / 3600 AS covered_hours,
    sum(greatest(observed_value, 0)) AS total_mm,
    count(*) FILTER (observed_value < 0) AS traces
FROM periods AS p
WHERE NOT EXISTS (
    SELECT 1 FROM periods AS longer
    WHERE longer.wigos_id = p.wigos_id AND longer.began <= p.began AND longer.ended >= p.ended
        AND (longer.began < p.began OR longer.ended > p.ended))
GROUP BY ALL
