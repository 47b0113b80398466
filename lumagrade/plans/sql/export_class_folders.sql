WITH labels AS (
    SELECT id_code, min(diagnosis) AS diagnosis FROM train_manifest WHERE diagnosis BETWEEN 0 AND 4 GROUP BY id_code
), labelled AS (
    SELECT id_code, diagnosis, file_bytes, list_bool_and([
        strlen(name) BETWEEN 1 AND 255 AND name NOT IN ('.', '..') AND NOT contains(name, chr(0))
        FOR name IN string_split(id_code || '.png', '/')
    ]) AS storable
    FROM labels JOIN input_files ON file_path = 'train_images/' || id_code || '.png'
    WHERE file_bytes IS NOT NULL
)
SELECT
    id_code,
    diagnosis,
    if(storable, 'exported', 'bad_name') AS status,
    if(storable, octet_length(file_bytes), NULL) AS n_bytes,
    if(storable, sha256(file_bytes), NULL) AS sha256
FROM labelled
