-- Intervals of at least twice a station's most frequent one.
WITH times AS (
    SELECT DISTINCT wigos_id, date_trunc('minute', result_time) AS gap_start
    FROM observations
    WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL
),
intervals AS (
    SELECT *, lead(gap_start) OVER (PARTITION BY wigos_id ORDER BY gap_start) AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS length
    FROM times
    QUALIFY gap_end IS NOT NULL
),
usual AS (
    SELECT wigos_id, length AS usual_minutes
    FROM intervals
    GROUP BY wigos_id, length
    QUALIFY row_number() OVER (PARTITION BY wigos_id ORDER BY count(*) DESC, length) = 1
)
SELECT wigos_id, gap_start, gap_end, usual_minutes, length // usual_minutes - 1 AS missed_reports
FROM intervals
JOIN usual USING (wigos_id)
WHERE length >= 2 * usual_minutes
