-- The running-loss reports as progress lines.
WITH lines AS (
    SELECT * FROM batch_log
    QUALIFY row_number() OVER (PARTITION BY run_id, fold, epoch, batch_no ORDER BY log_id DESC) = 1
), finite AS (
    SELECT *, if(fold = 0, 20, 100) AS every, max(batch_no) OVER (PARTITION BY run_id, fold, epoch) + 1 AS length
    FROM lines
    QUALIFY isfinite(loss)
), plans AS (
    SELECT run_id, fold, printf('/%03d', arg_max(n_epochs, log_id)) AS planned FROM epoch_log GROUP BY ALL
)
SELECT run_id, fold, epoch, due.batch_no, printf(
    'Epoch %03d%s | Batch: %03d/%03d | Cost: %.4f | Avg Loss: %.4f',
    epoch, coalesce(planned, ''), due.batch_no + 1, length, due.loss, avg(recent.loss)
) AS report_line
FROM finite AS due JOIN finite AS recent USING (run_id, fold, epoch, every, length) LEFT JOIN plans USING (run_id, fold)
WHERE due.batch_no % every = 0 AND recent.batch_no > due.batch_no - every AND recent.batch_no <= due.batch_no
GROUP BY run_id, fold, epoch, due.batch_no, due.loss, length, planned
