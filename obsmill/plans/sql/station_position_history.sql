-- One version per stay of a station at one position.
WITH places AS (
    SELECT wigos_id, result_time, latitude, longitude, altitude
    FROM observations
    WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (
        PARTITION BY wigos_id, result_time
        ORDER BY ktimestamp DESC, partition_id DESC, koffset DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY wigos_id ORDER BY result_time)
        - row_number() OVER (
            PARTITION BY wigos_id, latitude, longitude, altitude ORDER BY result_time) AS run
    FROM places
),
stays AS (
    SELECT wigos_id, latitude, longitude, altitude,
        min(result_time) AS valid_from, count(*) AS report_times
    FROM numbered
    GROUP BY wigos_id, latitude, longitude, altitude, run
)
SELECT wigos_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no,
    latitude, longitude, altitude,
    valid_from, lead(valid_from) OVER in_order AS valid_to, report_times
FROM stays
WINDOW in_order AS (PARTITION BY wigos_id ORDER BY valid_from)
