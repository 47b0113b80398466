-- Where each listed id's file lands in the class layout.
WITH ids AS (
    SELECT id_code, min(diagnosis) FILTER (diagnosis BETWEEN 0 AND 4) AS diagnosis
    FROM train_manifest
    WHERE id_code IS NOT NULL
    GROUP BY id_code
)
SELECT id_code, diagnosis,
    CASE WHEN diagnosis IS NULL THEN 'no_label' WHEN file_bytes IS NULL THEN 'no_file' ELSE 'sorted' END AS status,
    if(status = 'sorted', 'train/' || diagnosis || '/' || id_code || '.png', NULL) AS target_path,
    if(status = 'sorted', octet_length(file_bytes), NULL) AS n_bytes,
    if(status = 'sorted', sha256(file_bytes), NULL) AS sha256
FROM ids LEFT JOIN input_files ON file_path = 'train_images/' || id_code || '.png'
