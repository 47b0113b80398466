-- Lit pixels and checksum of every sound raster in grey.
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
)
SELECT raster_id, height, width, count(*) FILTER (grey > 7) AS n_lit, sum(grey * (pixel + 1))::BIGINT AS checksum
FROM (SELECT *, (299 * r + 587 * g + 114 * b + 500) // 1000 AS grey FROM rgb)
GROUP BY ALL
