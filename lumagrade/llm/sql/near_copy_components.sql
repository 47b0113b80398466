-- The smallest id that each document reaches through links between sets of 3-word shingles that overlap by 90%.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 2, least(len(words), 1)) + 1), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM sets
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, len(shingles)::BIGINT AS n_shingles, min(target) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
