-- Confusion counts, loss and macro-F1 per run, fold and epoch.
WITH lines AS (
    SELECT * FROM fold_logits
    QUALIFY row_number() OVER (PARTITION BY run_id, fold, phase, epoch, row_no, qid ORDER BY log_id DESC) = 1
), held_out AS (
    SELECT run_id, fold, epoch, row_no, label = 1 AS positive, logit::DOUBLE AS z, 1 / (1 + exp(least(-z, 700))) AS p
    FROM lines JOIN train_sequences USING (row_no)
    WHERE phase = 'val' AND epoch IS NOT NULL AND qid IS NULL AND isfinite(logit) AND label IN (0, 1)
), counts AS (
    SELECT run_id, fold, epoch,
        count(*) FILTER (positive AND p > 0.5) AS tp,
        count(*) FILTER (NOT positive AND p > 0.5) AS fp,
        count(*) FILTER (positive AND NOT p > 0.5) AS fn,
        count(*) FILTER (NOT positive AND NOT p > 0.5) AS tn,
        avg(ln(1 + exp(-abs(z))) + if(positive = (z > 0), 0, abs(z))) AS loss
    FROM held_out
    GROUP BY run_id, fold, epoch
)
SELECT *, list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)]) AS macro_f1
FROM counts
