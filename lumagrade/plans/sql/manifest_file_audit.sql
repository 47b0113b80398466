-- Manifest ids against the files of their flat stores.
WITH lines AS (
    SELECT 'train' AS dataset, id_code FROM train_manifest
    UNION ALL
    SELECT 'test', id_code FROM test_manifest
), listed AS (
    SELECT dataset, id_code, count(*) AS n FROM lines WHERE id_code IS NOT NULL GROUP BY ALL
), files AS (
    SELECT split_part(file_path, '_', 1) AS dataset, split_part(file_path, '/', 2)[:-5] AS id_code,
        coalesce(octet_length(file_bytes), 0) AS n_bytes
    FROM input_files
    WHERE regexp_full_match(file_path, '(train|test)_images/[^/]*\.png')
)
SELECT dataset, id_code, coalesce(n, 0) AS n_lines, n_bytes, CASE
    WHEN n IS NULL THEN 'unlisted' WHEN n_bytes IS NULL THEN 'missing' WHEN n_bytes = 0 THEN 'empty' ELSE 'ok'
    END AS status
FROM listed FULL JOIN files USING (dataset, id_code)
