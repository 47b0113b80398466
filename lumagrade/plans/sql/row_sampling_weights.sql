-- The class-balancing weight of every labelled id.
WITH labels AS (
    SELECT id_code, min(diagnosis) AS diagnosis
    FROM train_manifest
    WHERE id_code IS NOT NULL AND diagnosis BETWEEN 0 AND 4
    GROUP BY id_code
), weighted AS (
    SELECT *, count(*) OVER (PARTITION BY diagnosis) AS class_count, count(*) OVER () / class_count AS weight
    FROM labels
)
SELECT *, weight / sum(weight) OVER () AS draw_probability FROM weighted
