WITH clock AS (
    SELECT max(written_at) AS now FROM stored_folders
), replaced AS (
    SELECT *, (
        SELECT min(later.published_at) FROM stored_folders later
        WHERE later.table_name = own.table_name AND later.published_at > own.published_at
            AND later.published_at <= now AND later.covers_until >= own.published_at
    ) AS superseded_at
    FROM stored_folders own, clock
), judged AS (
    SELECT *, CASE
        WHEN published_at IS NULL AND written_at > now - INTERVAL 1 HOUR THEN 'writing'
        WHEN published_at IS NULL THEN 'abandoned'
        WHEN superseded_at IS NULL THEN 'current'
        WHEN EXISTS (
            SELECT 1 FROM table_readers reader
            WHERE reader.table_name = replaced.table_name
                AND (lease_until IS NULL OR lease_until > now)
                AND opened_at >= published_at AND opened_at < superseded_at) THEN 'in_use'
        ELSE 'superseded' END AS status
    FROM replaced
)
SELECT folder_id, table_name, kind, size_bytes, superseded_at, status,
    status IN ('abandoned', 'superseded') AS expired
FROM judged
