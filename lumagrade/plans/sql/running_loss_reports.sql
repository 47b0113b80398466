-- The mean loss since the previous report, at every batch that reports.
WITH lines AS (
    SELECT * FROM batch_log
    QUALIFY row_number() OVER (PARTITION BY run_id, fold, epoch, batch_no ORDER BY log_id DESC) = 1
), finite AS (
    SELECT *, if(fold = 0, 20, 100) AS every FROM lines WHERE isfinite(loss)
)
SELECT run_id, fold, epoch, due.batch_no, due.loss AS batch_loss, count(*)::INTEGER AS n_batches,
    avg(recent.loss) AS mean_loss
FROM finite AS due JOIN finite AS recent USING (run_id, fold, epoch, every)
WHERE due.batch_no % every = 0 AND recent.batch_no > due.batch_no - every AND recent.batch_no <= due.batch_no
GROUP BY ALL
