-- Unweighted mean F1 of the occurring grades per run and epoch.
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
), outcomes AS (
    SELECT run_id, epoch, count(*) AS n_images,
        count(*) FILTER (diagnosis = grade AND prediction = grade) AS tp,
        count(*) FILTER (diagnosis != grade AND prediction = grade) AS fp,
        count(*) FILTER (diagnosis = grade AND prediction != grade) AS fn
    FROM (SELECT *, unnest(range(5)) AS grade FROM predicted JOIN labels USING (id_code))
    GROUP BY run_id, epoch, grade
)
SELECT run_id, epoch, n_images, count(*)::INTEGER AS n_classes, avg(2 * tp / (2 * tp + fp + fn)) AS macro_f1
FROM outcomes
WHERE tp + fp + fn > 0
GROUP BY run_id, epoch, n_images
