-- The validation epochs that beat 0 and all earlier ones.
WITH lines AS (
    SELECT * FROM epoch_log
    QUALIFY row_number() OVER (PARTITION BY run_id, fold, epoch, phase ORDER BY log_id DESC) = 1
)
SELECT run_id, fold, epoch, metric, greatest(0, max(metric) OVER earlier) AS best_before,
    metric > best_before AS improved
FROM lines
WHERE phase = 'val' AND isfinite(metric)
WINDOW earlier AS (PARTITION BY run_id, fold ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
