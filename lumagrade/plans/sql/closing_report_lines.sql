-- The closing line of every run and fold.
WITH lines AS (
    SELECT * FROM epoch_log
    QUALIFY row_number() OVER (PARTITION BY run_id, fold, epoch, phase ORDER BY log_id DESC) = 1
),
folds AS (
    SELECT run_id, fold,
           coalesce(max(metric) FILTER (phase = 'val' AND isfinite(metric) AND metric > 0), 0) AS best,
           max(elapsed_s) FILTER (isfinite(elapsed_s) AND elapsed_s >= 0) AS seconds
    FROM lines
    GROUP BY ALL
)
SELECT run_id, fold,
       printf('Training complete in %s | Best val %s: %.6f',
              coalesce(printf('%.0fm %.0fs', floor(seconds / 60), seconds % 60), 'n/a'),
              if(fold = 0, 'Acc', 'F1'), best) AS report_line
FROM folds
