-- The best validation epoch of every run and fold.
WITH lines AS (
    SELECT * FROM epoch_log
    QUALIFY row_number() OVER (PARTITION BY run_id, fold, epoch, phase ORDER BY log_id DESC) = 1
), best AS (
    SELECT * FROM lines
    WHERE phase = 'val' AND isfinite(metric) AND metric > 0
    QUALIFY row_number() OVER (PARTITION BY run_id, fold ORDER BY metric DESC, epoch) = 1
), training AS (
    SELECT run_id, fold, epoch, metric AS train_metric FROM lines WHERE phase = 'train' AND isfinite(metric)
)
SELECT run_id, fold, epoch AS best_epoch, metric AS val_metric, if(isfinite(loss), loss, NULL) AS val_loss, train_metric
FROM best LEFT JOIN training USING (run_id, fold, epoch)
