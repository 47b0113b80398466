-- The lines of the delivered manifests, each with its status.
WITH files AS (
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
), judged AS (
    SELECT *, CASE
        WHEN len(fields) != if(labelled, 2, 1) THEN 'bad_fields'
        WHEN fields[1] = '' THEN 'no_id'
        WHEN labelled AND NOT regexp_full_match(fields[2], '[0-4]') THEN 'bad_label'
        ELSE 'ok' END AS status
    FROM parsed
)
SELECT file_path, labelled,
    if(status IN ('ok', 'bad_label'), fields[1], NULL) AS id_code,
    if(status = 'ok', try_cast(fields[2] AS INTEGER), NULL) AS diagnosis,
    status
FROM judged
