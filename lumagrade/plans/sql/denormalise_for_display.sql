-- Every sound raster's tensor, turned back into a viewable image.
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
), tensors AS (
    SELECT raster_id, pixel, height * width AS area, unnest([0, 1, 2]) AS channel,
        unnest([(r / 255 - 0.460) / 0.249, (g / 255 - 0.247) / 0.138, (b / 255 - 0.080) / 0.081]) AS t
    FROM rgb
), display AS (
    SELECT *, t * [0.251, 0.140, 0.083][channel + 1] + [0.457, 0.247, 0.082][channel + 1] AS unclipped,
        least(1, greatest(0, unclipped)) AS v
    FROM tensors
)
SELECT raster_id, count(*) FILTER (v != unclipped) AS n_clipped, avg(v) AS mean_value,
    sum(v * (3 * pixel + channel + 1)) AS weighted_sum
FROM display
GROUP BY raster_id
