"""Loads with references enforced. All rows are made up for the tests, but for those compared with SQL."""

from __future__ import annotations

from daybook.plans import sql_text
from daybook.plans.references import ReferenceLoad, current_orders, load_source_tables
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


def test_job_matches_sql(spark, duck):
    expected = duck("sf0.01").execute(sql_text("load_source_tables")).fetchall()
    assert_same_rows(rows_of(load_source_tables(spark, data_dir("sf0.01"))), expected)


def test_rows_below_a_missing_manager_go_and_loops_stay(spark, tmp_path):
    job = ReferenceLoad(spark, str(tmp_path))
    people = [(1, None), (2, 1), (3, 99), (4, 3), (5, 4), (6, 7), (7, 6), (8, 8), (9, 6)]
    job.load("employees", spark.createDataFrame(people, "employee_id short, reports_to short"))
    assert sorted(r.employee_id for r in job.loaded("employees").collect()) == [1, 2, 6, 7, 8, 9]
    job.load("customers", spark.createDataFrame([("A",), ("b ",)], "customer_id string"))
    job.load("shippers", spark.createDataFrame([], "shipper_id short"))
    orders = [(1, "A", 1, None), (2, "a", 1, None), (3, "A", 5, None), (4, "b ", None, None), (5, "A", 4, 1),
              (6, None, None, None)]
    job.load("orders", spark.createDataFrame(orders, "order_id long, customer_id string, employee_id short, ship_via short"))
    assert {r.order_id: (r.outcome, r.failed_reference) for r in job.rows("orders").collect()} == {
        1: ("loaded", None), 2: ("missing_parent", "customer_id"), 3: ("parent_set_aside", "employee_id"),
        4: ("loaded", None), 5: ("missing_parent", "ship_via"), 6: ("loaded", None)}
    delivered = [(1, 1.0), (1, 1.0), (2, 1.0), (None, 2.0), (None, 2.0), (9, float("nan"))]
    job.load("order_lines", spark.createDataFrame(delivered, "order_id long, quantity double"))
    assert rows_of(job.summary("order_lines")) == [("order_lines", 6, 4, 1, 1)]
    assert job.loaded("order_lines").columns == ["order_id", "quantity"]


def test_extracts_are_dealt_by_order_before_they_are_sorted(spark):
    plan = current_orders(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" in plan and "Sort [" not in plan.split("Exchange hashpartitioning(order_id", 1)[1]
