-- Backlog, lost records and rows loaded twice, per partition.
WITH records AS (
    SELECT partition_id, logged_at,
        CASE WHEN EXISTS (
                SELECT 1 FROM observations AS o
                WHERE o.partition_id = r.partition_id AND o.koffset = r.koffset) THEN 'loaded'
            WHEN koffset <= max_offset THEN 'lost'
            ELSE 'backlog' END AS state
    FROM observation_log AS r
    LEFT JOIN load_offsets USING (partition_id)
),
in_log AS (
    SELECT partition_id, count(*) AS log_records,
        count(*) FILTER (state = 'loaded') AS loaded,
        count(*) FILTER (state = 'lost') AS lost,
        count(*) FILTER (state = 'backlog') AS backlog,
        min(logged_at) FILTER (state = 'backlog') AS oldest_backlog
    FROM records
    GROUP BY partition_id
),
in_table AS (
    SELECT partition_id, count(*) AS stored_rows, count(*) - count(DISTINCT koffset) AS surplus_rows
    FROM observations
    GROUP BY partition_id
)
SELECT partition_id, max_offset, coalesce(log_records, 0) AS log_records,
    coalesce(loaded, 0) AS loaded, coalesce(lost, 0) AS lost, coalesce(backlog, 0) AS backlog,
    oldest_backlog, coalesce(stored_rows, 0) AS stored_rows,
    coalesce(surplus_rows, 0) AS surplus_rows
FROM load_offsets
FULL JOIN in_log USING (partition_id)
FULL JOIN in_table USING (partition_id)
