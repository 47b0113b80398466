-- Each run's epoch with the highest quadratic weighted kappa, and the run's rank by it.
WITH labels AS (
    SELECT id_code, min(diagnosis) AS diagnosis
    FROM train_manifest
    WHERE id_code IS NOT NULL AND diagnosis BETWEEN 0 AND 4
    GROUP BY id_code
), lines AS (
    SELECT * FROM image_logits
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch, id_code ORDER BY log_id DESC) = 1
), cells AS (
    SELECT run_id, epoch, diagnosis, list_position(logits, list_max(logits)) - 1 AS prediction, count(*) AS n
    FROM lines JOIN labels USING (id_code)
    WHERE len(logits) = 5 AND len([x FOR x IN logits IF isfinite(x)]) = 5
    GROUP BY ALL
), pairings AS (
    SELECT run_id, epoch, sqrt(sum(a.n * b.n))::BIGINT AS n_images,
        sum(a.n * b.n * (a.diagnosis - a.prediction) ** 2) AS observed,
        sum(a.n * b.n * (a.diagnosis - b.prediction) ** 2) AS by_chance
    FROM cells a JOIN cells b USING (run_id, epoch)
    GROUP BY ALL
), best AS (
    SELECT run_id, epoch AS best_epoch, n_images, round(1 - observed / by_chance, 9) AS kappa
    FROM pairings
    WHERE by_chance > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY kappa DESC, epoch) = 1
)
SELECT *, rank() OVER (ORDER BY kappa DESC) AS run_rank FROM best
