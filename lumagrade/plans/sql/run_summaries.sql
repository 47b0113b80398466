-- Completion, duration and best scores of every run.
WITH lines AS (
    SELECT * FROM epoch_log
    QUALIFY row_number() OVER (PARTITION BY run_id, fold, epoch, phase ORDER BY log_id DESC) = 1
), folds AS (
    SELECT run_id, count(DISTINCT epoch) AS n_epochs_seen,
        count(*) FILTER (phase = 'val' AND epoch = n_epochs) > 0 AS finished,
        coalesce(max(metric) FILTER (phase = 'val' AND isfinite(metric) AND metric > 0), 0) AS best,
        max(elapsed_s) FILTER (isfinite(elapsed_s)) AS elapsed_s
    FROM lines
    GROUP BY run_id, fold
)
SELECT run_id, count(*)::INTEGER AS n_folds, sum(n_epochs_seen)::INTEGER AS n_epochs_seen,
    bool_and(finished) AS finished, avg(best) AS mean_best, min(best) AS min_best, max(best) AS max_best,
    sum(elapsed_s) AS total_seconds
FROM folds
GROUP BY run_id
