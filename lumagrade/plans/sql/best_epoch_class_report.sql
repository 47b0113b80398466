-- How each grade fares in a run's most accurate epoch.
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
    SELECT run_id, epoch, grade, count(*) FILTER (prediction = diagnosis) / count(*) AS share,
        count(*) FILTER (diagnosis = grade AND prediction = grade) AS tp,
        count(*) FILTER (diagnosis != grade AND prediction = grade) AS fp,
        count(*) FILTER (diagnosis = grade AND prediction != grade) AS fn
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS grade FROM predicted JOIN labels USING (id_code))
    GROUP BY run_id, epoch, grade
)
SELECT run_id, grade AS diagnosis, epoch AS best_epoch, tp, fp, fn, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM outcomes
WHERE share > 0
QUALIFY rank() OVER (PARTITION BY run_id ORDER BY share DESC, epoch) = 1
