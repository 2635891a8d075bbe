-- The five nearest other stations within 300 km, by comparing every pair.
WITH stations AS (
    SELECT wigos_id, latitude, longitude
    FROM observations
    WHERE wigos_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (
        PARTITION BY wigos_id ORDER BY ktimestamp DESC, partition_id DESC, koffset DESC) = 1
),
distances AS (
    SELECT a.wigos_id, b.wigos_id AS neighbour_id,
        CAST(round(2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS BIGINT) AS distance_m
    FROM stations AS a
    JOIN stations AS b ON a.wigos_id != b.wigos_id
)
SELECT wigos_id,
    CAST(row_number() OVER (PARTITION BY wigos_id ORDER BY distance_m, neighbour_id) AS INTEGER)
        AS neighbour_rank,
    neighbour_id, distance_m
FROM distances
WHERE distance_m <= 300000
QUALIFY neighbour_rank <= 5
