-- Each employee's depth in the management chart and the top manager reached.
WITH RECURSIVE tops AS (
  SELECT employee_id FROM employees
  WHERE reports_to IS NULL OR reports_to NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
), walk(employee_id, level, top) AS (
  SELECT employee_id, 0, employee_id FROM tops
  UNION ALL
  SELECT e.employee_id, w.level + 1, w.top
  FROM employees e JOIN walk w ON e.reports_to = w.employee_id
  WHERE e.employee_id NOT IN (SELECT employee_id FROM tops)
)
SELECT e.employee_id, CAST(w.level AS INTEGER) AS level, CAST(w.top AS SMALLINT) AS top_manager_id
FROM employees e LEFT JOIN walk w USING (employee_id)
