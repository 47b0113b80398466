-- Class counts and weights of the ids that each run did not validate on.
WITH labels AS (
    SELECT id_code, min(diagnosis) AS diagnosis
    FROM train_manifest
    WHERE id_code IS NOT NULL AND diagnosis BETWEEN 0 AND 4
    GROUP BY id_code
), grid AS (
    SELECT run_id, unnest([0, 1, 2, 3, 4]) AS diagnosis FROM (SELECT DISTINCT run_id FROM image_logits)
), validated AS (
    SELECT DISTINCT run_id, id_code, true AS held_out FROM image_logits
), counts AS (
    SELECT run_id, diagnosis, count(id_code) FILTER (held_out IS NULL) AS n_train, count(held_out) AS n_val
    FROM grid LEFT JOIN labels USING (diagnosis) LEFT JOIN validated USING (run_id, id_code)
    GROUP BY run_id, diagnosis
)
SELECT *, sum(n_train) OVER (PARTITION BY run_id) / nullif(n_train, 0) AS weight FROM counts
