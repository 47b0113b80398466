-- Rows, positives and batches on both sides of every recorded fold.
WITH named AS (
    SELECT DISTINCT run_id, fold, row_no FROM fold_logits WHERE phase = 'val'
), folds AS (
    SELECT DISTINCT run_id, fold FROM named
), views AS (
    SELECT run_id, fold, label, if(is_named, 'val', 'train') AS split
    FROM folds JOIN train_sequences ON label IN (0, 1)
    LEFT JOIN (SELECT *, true AS is_named FROM named) USING (run_id, fold, row_no)
)
SELECT run_id, fold, split, count(label) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
    ceil(n_rows / 16)::BIGINT AS n_batches
FROM (SELECT *, unnest(['train', 'val']) AS split FROM folds) LEFT JOIN views USING (run_id, fold, split)
GROUP BY run_id, fold, split
