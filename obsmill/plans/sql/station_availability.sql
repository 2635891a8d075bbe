-- Each station's daily coverage of the four six-hour periods.
WITH reports AS (
    SELECT wigos_id, result_time, CAST(timezone('UTC', result_time) AS DATE) AS report_date,
        hour(timezone('UTC', result_time)) // 6 AS period,
        ktimestamp * 1000 - epoch_us(result_time) <= 3600000000 AS timely
    FROM observations
    WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL
),
expected AS (
    SELECT wigos_id, report_date
    FROM (SELECT wigos_id, min(report_date) AS since FROM reports GROUP BY wigos_id)
    JOIN (SELECT DISTINCT report_date FROM reports) ON report_date >= since
)
SELECT wigos_id, report_date, count(DISTINCT result_time) AS report_times,
    CAST(count(DISTINCT period) AS INTEGER) AS periods,
    CAST(count(DISTINCT period) FILTER (timely) AS INTEGER) AS timely_periods,
    CASE periods WHEN 4 THEN 'complete' WHEN 0 THEN 'silent' ELSE 'partial' END AS status
FROM expected
LEFT JOIN reports USING (wigos_id, report_date)
GROUP BY wigos_id, report_date
