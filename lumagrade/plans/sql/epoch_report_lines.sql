-- Every current epoch line as report text.
WITH lines AS (
    SELECT * FROM epoch_log
    QUALIFY row_number() OVER (PARTITION BY run_id, fold, epoch, phase ORDER BY log_id DESC) = 1
)
SELECT run_id, fold, epoch, phase, printf(
    'Epoch %03d/%03d | %s Loss: %s %s: %s | %s', epoch, n_epochs, phase,
    if(isfinite(loss), printf('%.4f', loss), 'n/a'),
    if(fold = 0, 'Acc', 'F1'),
    if(isfinite(metric), printf('%.4f', metric), 'n/a'),
    if(isfinite(elapsed_s) AND elapsed_s >= 0, printf('%.0fm %.0fs', floor(elapsed_s / 60), elapsed_s % 60), 'n/a')
) AS report_line
FROM lines
