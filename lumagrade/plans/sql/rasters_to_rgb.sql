-- Soundness of every raster, and the checksum of its RGB form.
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
), converted AS (
    SELECT raster_id, height, width, sum(3 * pixel * (r + g + b) + r + 2 * g + 3 * b)::BIGINT AS checksum
    FROM rgb
    GROUP BY ALL
)
SELECT raster_id, checksum IS NOT NULL AS sound, converted.height, converted.width, checksum
FROM rasters LEFT JOIN converted USING (raster_id)
