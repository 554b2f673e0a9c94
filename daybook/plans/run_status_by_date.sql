-- Tries, failures, successful tasks, finish flag and last end per logical date.
SELECT logical_date, count(*) AS tries, count(*) FILTER (WHERE state = 'failed') AS failed_tries,
       count(DISTINCT task_id) FILTER (WHERE state = 'success') AS tasks_succeeded,
       bool_or(task_id = 'log_execution_results' AND state = 'success') AS finished,
       max(end_ts) AS last_end_ts
FROM task_runs GROUP BY logical_date
