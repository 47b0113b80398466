-- Size and checksum of every sound raster without its dark rows and columns.
WITH sound AS (
    SELECT *, [('0x' || pair)::INTEGER FOR pair IN regexp_extract_all(hex(pixels), '..')] AS bytes
    FROM rasters
    WHERE height >= 1 AND width >= 1 AND channels IN (1, 3, 4)
        AND octet_length(pixels) = height::HUGEINT * width * channels
), samples AS (
    SELECT * EXCLUDE (pixels, bytes), unnest(bytes) AS v, unnest(range(len(bytes))) AS i FROM sound
), rgb AS (
    SELECT raster_id, diagnosis, height, width, channels, i // channels AS pixel,
        max(v) FILTER (channels = 1 OR i % channels = 2) AS r,
        max(v) FILTER (channels = 1 OR i % channels = 1) AS g,
        max(v) FILTER (i % channels = 0) AS b
    FROM samples
    GROUP BY ALL
), placed AS (
    SELECT *, pixel // width AS y, pixel % width AS x, (299 * r + 587 * g + 114 * b + 500) // 1000 > 7 AS lit FROM rgb
), kept AS (
    SELECT * FROM placed
    QUALIFY bool_or(lit) OVER (PARTITION BY raster_id, y) AND bool_or(lit) OVER (PARTITION BY raster_id, x)
        OR channels > 1 AND NOT bool_or(lit) OVER (PARTITION BY raster_id)
), numbered AS (
    SELECT raster_id, y, x, r, g, b, lit, row_number() OVER (PARTITION BY raster_id ORDER BY pixel) - 1 AS n FROM kept
)
SELECT raster_id, count(*) FILTER (lit) = 0 AS all_dark,
    count(DISTINCT y)::INTEGER AS height, count(DISTINCT x)::INTEGER AS width, least(sound.channels, 3) AS channels,
    coalesce(sum(if(sound.channels = 1, g * (n + 1), 3 * n * (r + g + b) + r + 2 * g + 3 * b)), 0)::BIGINT AS checksum
FROM (SELECT raster_id, channels FROM sound) AS sound LEFT JOIN numbered USING (raster_id)
GROUP BY raster_id, sound.channels
