-- The stored positions that are invalid, and what each becomes.
WITH fixes AS (
    SELECT DISTINCT partition_id, koffset, wigos_id, latitude AS lat, longitude AS lon,
        CASE WHEN abs(longitude) <= 90 AND abs(latitude) <= 180 THEN 'swapped'
            WHEN abs(latitude) <= 90 AND longitude BETWEEN 180 AND 360 THEN 'wrapped'
            ELSE 'unfixable' END AS fix
    FROM observations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
        AND NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
)
SELECT partition_id, koffset, wigos_id, fix,
    CASE fix WHEN 'swapped' THEN lon WHEN 'wrapped' THEN lat END AS latitude,
    CASE fix WHEN 'swapped' THEN lat WHEN 'wrapped' THEN lon - 360 END AS longitude
FROM fixes
