-- The number of records in the flat log's last ten minutes.
WITH clock AS (
    SELECT max(logged_at) AS as_of,
        date_trunc('second', max(logged_at) - INTERVAL 10 MINUTE) AS cut_off
    FROM observation_log
)
SELECT as_of, cut_off,
    (SELECT count(*) FROM observation_log WHERE epoch_us(logged_at) >= epoch_us(cut_off) + 1000)
        AS recent_records
FROM clock
