-- Macro-F1 of each run's pooled last epochs at 99 thresholds.
WITH lines AS (
    SELECT * FROM fold_logits
    QUALIFY row_number() OVER (PARTITION BY run_id, fold, phase, epoch, row_no, qid ORDER BY log_id DESC) = 1
), held_out AS (
    SELECT run_id, fold, epoch, row_no, label = 1 AS positive, logit::DOUBLE AS z, 1 / (1 + exp(least(-z, 700))) AS p
    FROM lines JOIN train_sequences USING (row_no)
    WHERE phase = 'val' AND epoch IS NOT NULL AND qid IS NULL AND isfinite(logit) AND label IN (0, 1)
), pooled AS (
    SELECT * FROM held_out QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id, fold)
), counts AS (
    SELECT run_id, threshold_pct,
        count(*) FILTER (positive AND p > threshold_pct / 100) AS tp,
        count(*) FILTER (NOT positive AND p > threshold_pct / 100) AS fp,
        count(*) FILTER (positive AND NOT p > threshold_pct / 100) AS fn,
        count(*) FILTER (NOT positive AND NOT p > threshold_pct / 100) AS tn
    FROM (SELECT *, unnest(range(1, 100))::INTEGER AS threshold_pct FROM pooled)
    GROUP BY run_id, threshold_pct
)
SELECT *, list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)]) AS macro_f1,
    row_number() OVER (PARTITION BY run_id ORDER BY round(macro_f1, 9) DESC, threshold_pct) = 1 AS is_best
FROM counts
