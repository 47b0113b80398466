-- All 25 cells of true against predicted grade per run and epoch.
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
), repeated AS (
    SELECT run_id, epoch, 5 * diagnosis + prediction AS own_cell, unnest(range(25))::INTEGER AS cell
    FROM predicted JOIN labels USING (id_code)
)
SELECT run_id, epoch, cell // 5 AS diagnosis, cell % 5 AS prediction, count(*) FILTER (own_cell = cell) AS n_images
FROM repeated
GROUP BY run_id, epoch, cell
