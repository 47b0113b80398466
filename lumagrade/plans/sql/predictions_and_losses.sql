-- Grade and loss of every current line of saved logits.
WITH labels AS (
    SELECT id_code, min(diagnosis) AS diagnosis
    FROM train_manifest
    WHERE id_code IS NOT NULL AND diagnosis BETWEEN 0 AND 4
    GROUP BY id_code
), lines AS (
    SELECT * FROM image_logits
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch, id_code ORDER BY log_id DESC) = 1
), predicted AS (
    SELECT run_id, epoch, id_code, logits::DOUBLE[] AS z, list_position(z, list_max(z)) - 1 AS prediction
    FROM lines
    WHERE len(logits) = 5 AND len([x FOR x IN logits IF isfinite(x)]) = 5
)
SELECT run_id, epoch, id_code, prediction, diagnosis, prediction = diagnosis AS correct,
    round(ln(list_sum([exp(x - list_max(z)) FOR x IN z])) + (list_max(z) - z[diagnosis + 1]), 6) AS loss
FROM predicted LEFT JOIN labels USING (id_code)
