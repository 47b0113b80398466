-- Each photograph's class before and after the delivered regrades.
WITH labels AS (
    SELECT id_code, min(diagnosis) AS diagnosis
    FROM train_manifest
    WHERE id_code IS NOT NULL AND diagnosis BETWEEN 0 AND 4
    GROUP BY id_code
), files AS (
    SELECT file_path, modified_at, regexp_split_to_array(ltrim(try(decode(file_bytes)), chr(65279)), '\r?\n') AS lines
    FROM input_files
    WHERE regexp_full_match(file_path, 'manifests/[^/]*\.csv')
), lines AS (
    SELECT file_path, modified_at, contains(lines[1], ',') AS labelled, unnest(lines[2:]) AS line
    FROM files
    WHERE replace(lines[1], '"', '') IN ('id_code', 'id_code,diagnosis')
), parsed AS (
    SELECT file_path, modified_at, labelled, [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM lines
    WHERE line != ''
), regrades AS (
    SELECT fields[1] AS id_code,
        first(fields[2] ORDER BY modified_at DESC, file_path DESC, fields[2])::INTEGER AS regrade
    FROM parsed
    WHERE labelled AND len(fields) = 2 AND fields[1] != '' AND regexp_full_match(fields[2], '[0-4]')
    GROUP BY 1
), graded AS (
    SELECT id_code, labels.diagnosis AS old_diagnosis, coalesce(regrade, labels.diagnosis) AS diagnosis
    FROM labels FULL JOIN regrades USING (id_code)
)
SELECT graded.*,
    CASE WHEN old_diagnosis IS NULL THEN 'inserted' WHEN old_diagnosis != diagnosis THEN 'moved' ELSE 'kept'
    END AS action
FROM graded JOIN input_files ON file_path = 'train_images/' || id_code || '.png'
WHERE file_bytes IS NOT NULL
