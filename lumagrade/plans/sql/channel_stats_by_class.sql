-- Pixel mean and deviation per grade and channel.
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
), channel_values AS (
    SELECT raster_id, if(diagnosis BETWEEN 0 AND 4, diagnosis, -1) AS diagnosis,
        unnest(['R', 'G', 'B']) AS channel, unnest([r, g, b]) AS v
    FROM rgb
)
SELECT diagnosis, channel, count(DISTINCT raster_id) AS n_images, count(*) AS n_pixels,
    avg(v) AS mean_255, stddev_pop(v) AS std_255, mean_255 / 255 AS mean_unit, std_255 / 255 AS std_unit
FROM channel_values
GROUP BY diagnosis, channel
