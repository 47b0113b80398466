-- Whether each token row can be used.
WITH sequences AS (
    SELECT 'train' AS dataset, * FROM train_sequences
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_sequences
)
SELECT dataset, row_no, CASE
        WHEN tokens IS NULL THEN 'no_tokens'
        WHEN len(tokens) != 40 THEN 'bad_length'
        WHEN len([t FOR t IN tokens IF t BETWEEN 0 AND 5999]) != 40 THEN 'bad_token'
        WHEN dataset = 'train' AND coalesce(sequences.label NOT IN (0, 1), true) THEN 'bad_label'
        WHEN dataset = 'test' AND qid IS NULL THEN 'no_id'
        ELSE 'ok' END AS status,
    if(status = 'ok', len([t FOR t IN tokens IF t != 0]), NULL)::INTEGER AS n_words,
    if(status = 'ok', sequences.label, NULL)::INTEGER AS label
FROM sequences
