-- Length and energy of each valid token row's mean word vector.
WITH sequences AS (
    SELECT 'train' AS dataset, * FROM train_sequences
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM test_sequences
), valid AS (
    SELECT * FROM sequences WHERE len(tokens) = 40 AND len([t FOR t IN tokens IF t BETWEEN 0 AND 5999]) = 40
), entries AS (
    SELECT dataset, row_no, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS i
    FROM (SELECT dataset, row_no, unnest(tokens) AS token FROM valid) JOIN token_vectors USING (token)
    WHERE token != 0
), means AS (
    SELECT dataset, row_no, i, count(*) AS n, avg(x) AS x FROM entries GROUP BY dataset, row_no, i
)
SELECT dataset, row_no, coalesce(max(n), 0)::INTEGER AS n_words,
    sqrt(coalesce(sum(x * x), 0)) AS vector_norm, coalesce(sum(x * x * i), 0) AS energy
FROM valid LEFT JOIN means USING (dataset, row_no)
GROUP BY dataset, row_no
