"""Catch-up, resume, keyed entities, checks and hierarchy rules on small tables built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from daybook.operators.checks import foreign_key_violations, primary_key_violations
from daybook.operators.hierarchy import ancestor_pairs, levels
from daybook.operators.surrogate import assign_surrogate_keys
from daybook.plans.jobs import pending_dates, task_plan, upsert_entity
from daybook.plans.specs import FEED_SCHEMA
from daybook.sources.tables import VersionedTable
from tests.builders import day

RUNS_SCHEMA = "run_id long, dag_id string, task_id string, logical_date date, try_number int, state string"


def test_catch_up_finds_gaps_and_unfinished_dates(spark):
    runs = spark.createDataFrame([
        (1, "d", "log_execution_results", day(1), 1, "success"),
        (2, "d", "log_execution_results", day(3), 1, "failed"),
        (3, "d", "log_execution_results", day(3), 2, "success"),
        (4, "d", "load_orders_to_warehouse", day(2), 1, "success"),
        (5, "other", "log_execution_results", day(5), 1, "running"),
    ], RUNS_SCHEMA)
    pending = [r[0] for r in pending_dates(runs, day(1), day(5)).orderBy("logical_date").collect()]
    assert pending == [day(2), day(4), day(5)]


def test_resume_plan_lists_every_task(spark):
    runs = spark.createDataFrame([
        (1, "d", "extract_postgres_data", day(1), 1, "failed"),
        (2, "d", "extract_postgres_data", day(1), 2, "success"),
        (3, "d", "load_orders_to_warehouse", day(1), 1, "running"),
    ], RUNS_SCHEMA)
    plan = [tuple(r) for r in task_plan(runs, day(1)).collect()]
    assert plan == [("extract_postgres_data", "success", False), ("extract_csv_data", None, True),
                    ("load_orders_to_warehouse", "running", True),
                    ("load_order_details_to_warehouse", None, True), ("log_execution_results", None, True)]


def test_entity_upsert_on_all_columns_is_idempotent(spark, tmp_path):
    nan = float("nan")
    data = spark.createDataFrame([(1, 2, 3.0, 1.0, 0.0), (1, 2, 3.0, 1.0, 0.0), (1, 2, 3.5, 1.0, 0.0),
                                  (None, 2, nan, None, 0.0), (None, 2, nan, None, 0.0)], FEED_SCHEMA)
    table = VersionedTable(spark, str(tmp_path / "entity"), FEED_SCHEMA)
    keys = FEED_SCHEMA.fieldNames()
    first = upsert_entity(table, data, keys).count()
    assert first == 3 and upsert_entity(table, data, keys).count() == 3


def test_key_and_reference_checks(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
    pk = {(r["key_value"], r["row_count"]) for r in primary_key_violations(parent, ["id"], "p").collect()}
    assert pk == {("2", 2), (None, 1)}
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "pid int")
    fk = [tuple(r) for r in foreign_key_violations(child, "c", "pid", parent, "id").collect()]
    assert fk == [("c", "pid", "3", 2)]


def test_levels_and_teams_with_a_loop(spark):
    # 1 is the top; 2 and 3 report to 1; 4 to 2; 5 names no one known; 6 and 7 report to each other.
    people = spark.createDataFrame([(1, None), (2, 1), (3, 1), (4, 2), (5, 99), (6, 7), (7, 6)],
                                   "id int, boss int")
    lv = {r["id"]: (r["level"], r["top"]) for r in levels(people, "id", "boss").collect()}
    assert lv == {1: (0, 1), 2: (1, 1), 3: (1, 1), 4: (2, 1), 5: (0, 5), 6: (None, None), 7: (None, None)}
    pairs = {(r["member"], r["ancestor"]) for r in ancestor_pairs(people, "id", "boss").collect()}
    assert {(4, 2), (4, 1), (2, 1), (3, 1), (6, 7), (7, 6), (6, 6), (7, 7)} == pairs


def test_surrogate_keys_are_dense_and_grouped(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).alias("g"), F.col("id").alias("v")).repartition(5)
    out = assign_surrogate_keys(df, "sk", 10, [F.col("v")], group_col="g", buckets=7).collect()
    ids = sorted(r["sk"] for r in out)
    assert ids == list(range(11, 511))
    top_of = {g: max(r["sk"] for r in out if r["g"] == g) for g in range(3)}
    low_of = {g: min(r["sk"] for r in out if r["g"] == g) for g in range(3)}
    assert top_of[0] < low_of[1] and top_of[1] < low_of[2]
