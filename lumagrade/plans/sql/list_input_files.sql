-- Files and bytes by sender, folder and file type.
SELECT coalesce(uploader, 'unknown') AS uploader,
    coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS folder,
    regexp_extract(file_path, '\.([^./]*)$', 1) AS extension,
    count(*) AS n_files,
    count(*) FILTER (coalesce(octet_length(file_bytes), 0) = 0) AS n_empty,
    sum(coalesce(octet_length(file_bytes), 0))::BIGINT AS total_bytes,
    min(file_path) AS first_path
FROM input_files
GROUP BY 1, 2, 3
