-- The held-out predictions of each fold's best epoch.
WITH lines AS (
    SELECT * FROM fold_logits
    QUALIFY row_number() OVER (PARTITION BY run_id, fold, phase, epoch, row_no, qid ORDER BY log_id DESC) = 1
), held_out AS (
    SELECT run_id, fold, epoch, row_no, label = 1 AS positive, logit::DOUBLE AS z, 1 / (1 + exp(least(-z, 700))) AS p
    FROM lines JOIN train_sequences USING (row_no)
    WHERE phase = 'val' AND epoch IS NOT NULL AND qid IS NULL AND isfinite(logit) AND label IN (0, 1)
), counts AS (
    SELECT run_id, fold, epoch,
        count(*) FILTER (positive AND z > 0) AS tp,
        count(*) FILTER (NOT positive AND z > 0) AS fp,
        count(*) FILTER (positive AND NOT z > 0) AS fn,
        count(*) FILTER (NOT positive AND NOT z > 0) AS tn
    FROM held_out
    GROUP BY run_id, fold, epoch
), best AS (
    SELECT *, list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)]) AS score
    FROM counts
    WHERE score > 0
    QUALIFY row_number() OVER (PARTITION BY run_id, fold ORDER BY round(score, 9) DESC, epoch) = 1
)
SELECT run_id, fold, row_no, epoch AS best_epoch, score AS fold_macro_f1, positive::INTEGER AS label,
    round(p, 6) AS probability, (z > 0)::INTEGER AS prediction
FROM held_out JOIN best USING (run_id, fold, epoch)
