-- The five daily tasks of the last run date with their last state and whether to rerun.
WITH d AS (SELECT max(logical_date) AS d FROM task_runs),
tasks(task_id, pos) AS (VALUES ('extract_postgres_data', 0), ('extract_csv_data', 1),
  ('load_orders_to_warehouse', 2), ('load_order_details_to_warehouse', 3), ('log_execution_results', 4)),
last AS (
  SELECT task_id, arg_max(state, try_number) AS last_state
  FROM task_runs, d WHERE logical_date = d.d GROUP BY task_id
)
SELECT t.task_id, l.last_state, coalesce(l.last_state <> 'success', true) AS rerun
FROM tasks t LEFT JOIN last l USING (task_id) ORDER BY t.pos
