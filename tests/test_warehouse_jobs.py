"""Warehouse jobs, extract history and reporting chains against SQL statements of their results."""

from __future__ import annotations

import pytest

from daybook.plans import audits, history, jobs, sales, sql_text
from tests.conftest import data_dir

CASES = [
    (jobs.load_orders, "warehouse_orders"),
    (jobs.orders_without_lines, "warehouse_orders_without_lines"),
    (jobs.warehouse_integrity_audit, "warehouse_integrity"),
    (jobs.reload_lines_idempotent, "warehouse_keyed_lines"),
    (jobs.backfill_range, "range_summaries"),
    (jobs.catch_up, "pending_dates"),
    (jobs.resume_daily_run, "task_plan"),
    (audits.column_limit_violations, "column_limit_violations"),
    (history.open_orders_by_date, "open_orders_by_date"),
    (history.extract_diff, "extract_diff"),
    (history.order_change_history, "order_change_history"),
    (sales.employee_levels, "employee_levels"),
    (sales.team_sales_rollup, "team_sales_rollup"),
]


def test_daily_run_continues_the_range_load(spark, duck):
    """The daily job for the last date on the warehouse of the runs before it gives the same summary."""
    summary = jobs.daily_run(spark, data_dir("sf0.01")).collect()[0]
    expected = duck("sf0.01").execute(sql_text("range_summaries")).fetchall()
    last = max(expected)
    assert (summary["execution_date"], summary["total_orders"], summary["total_order_details"]) == last
