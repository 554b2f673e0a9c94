-- Per employee: the size and revenue of everyone reporting to them, directly or not.
WITH RECURSIVE current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY execution_date DESC, extracted_at,
               employee_id NULLS FIRST) AS rn
    FROM order_snapshots WHERE true)
  WHERE rn = 1),
sales AS (
  SELECT *, CASE WHEN isnan(unit_price) OR isnan(quantity) OR isnan(discount) THEN NULL
                 ELSE unit_price * quantity * (1 - discount) END AS amount
  FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_lines
        WHERE order_id IN (SELECT order_id FROM order_snapshots))
), own AS (
  SELECT e.employee_id, coalesce(sum(s.amount), 0.0) AS own_revenue
  FROM employees e LEFT JOIN current c ON c.employee_id = e.employee_id
  LEFT JOIN sales s ON s.order_id = c.order_id
  GROUP BY e.employee_id
), reach(member, ancestor) AS (
  SELECT employee_id, reports_to FROM employees
  WHERE reports_to IN (SELECT employee_id FROM employees)
  UNION
  SELECT r.member, e.reports_to FROM reach r JOIN employees e ON e.employee_id = r.ancestor
  WHERE e.reports_to IN (SELECT employee_id FROM employees)
), team AS (
  SELECT ancestor, count(*) AS n, sum(o.own_revenue) AS rev
  FROM (SELECT DISTINCT member, ancestor FROM reach WHERE member <> ancestor) r
  JOIN own o ON o.employee_id = r.member GROUP BY ancestor
)
SELECT o.employee_id, coalesce(t.n, 0) AS team_size, o.own_revenue + coalesce(t.rev, 0.0) AS team_revenue
FROM own o LEFT JOIN team t ON t.ancestor = o.employee_id
