-- Class and position of every PNG file in the class folders.
WITH samples AS (
    SELECT file_path, split_part(file_path, '/', 2) AS class_name
    FROM input_files
    WHERE regexp_full_match(file_path, '(?s)train/[^/]*/.*\.[pP][nN][gG]')
)
SELECT file_path, class_name,
    (dense_rank() OVER (ORDER BY class_name) - 1)::INTEGER AS class_index,
    row_number() OVER (ORDER BY class_name, file_path) - 1 AS sample_no,
    count(*) OVER (PARTITION BY class_name) AS class_size
FROM samples
