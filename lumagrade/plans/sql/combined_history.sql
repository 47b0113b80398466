-- The learning curves of both logs, tagged by origin.
WITH epochs AS (
    SELECT * FROM epoch_log
    QUALIFY row_number() OVER (PARTITION BY run_id, fold, epoch, phase ORDER BY log_id DESC) = 1
), batches AS (
    SELECT * FROM batch_log
    QUALIFY row_number() OVER (PARTITION BY run_id, fold, epoch, batch_no ORDER BY log_id DESC) = 1
)
SELECT 'epoch_log' AS origin, run_id, fold, epoch, phase,
    if(isfinite(loss), loss, NULL) AS loss, if(isfinite(metric), metric, NULL) AS metric
FROM epochs
UNION ALL
SELECT 'batch_log', run_id, fold, epoch, 'train', sum(loss * weight) / sum(weight), NULL
FROM (SELECT *, if(isfinite(loss) AND n_rows > 0, n_rows, NULL) AS weight FROM batches)
GROUP BY run_id, fold, epoch
