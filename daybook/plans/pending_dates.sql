-- Dates from the first to the last extract date whose daily run has not finished.
WITH span AS (SELECT min(execution_date) AS a, max(execution_date) AS b FROM order_snapshots),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS logical_date FROM span)
SELECT logical_date FROM days
WHERE logical_date NOT IN (SELECT logical_date FROM task_runs
                           WHERE task_id = 'log_execution_results' AND state = 'success')
ORDER BY logical_date
