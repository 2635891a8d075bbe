-- Daily frequency of each present-weather code.
WITH readings AS (
    SELECT *
    FROM observations
    WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL AND isfinite(observed_value)
        AND observed_property = 'present_weather'
    QUALIFY row_number() OVER (
        PARTITION BY wigos_id, observed_property, result_time
        ORDER BY ktimestamp DESC, partition_id DESC, koffset DESC) = 1
),
counts AS (
    SELECT CAST(timezone('UTC', result_time) AS DATE) AS report_date,
        CAST(observed_value AS INTEGER) AS code_figure,
        count(*) AS readings, count(DISTINCT wigos_id) AS stations
    FROM readings
    WHERE observed_value BETWEEN 0 AND 510 AND observed_value = floor(observed_value)
    GROUP BY ALL
)
SELECT report_date, counts.code_figure, meaning, readings, stations,
    readings / sum(readings) OVER (PARTITION BY report_date) AS share
FROM counts
LEFT JOIN bufr_codes ON fxxyyy = '020003' AND bufr_codes.code_figure = counts.code_figure
