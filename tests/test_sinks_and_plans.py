"""File round trips of awkward text and arrays, and properties of the physical plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from daybook.operators.surrogate import assign_surrogate_keys, tasks_for
from daybook.plans import sales
from daybook.plans.specs import read_table
from daybook.plans.warehouse import priced_report
from daybook.session import new_workspace, path_join
from daybook.sources import files
from daybook.sources.snapshots import read_snapshots, write_snapshot
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_long_text_survives_csv(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    path = path_join(new_workspace(spark, "csv-trip"), "documents")
    files.write_csv(docs, path)
    back = files.read_csv(spark, path, docs.schema)
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0


def test_arrays_and_nulls_survive_json(spark):
    vectors = read_table(spark, data_dir("sf0.001"), "embeddings")
    path = path_join(new_workspace(spark, "json-trip"), "embeddings")
    files.write_json(vectors, path)
    back = files.read_json(spark, path, vectors.schema)
    assert back.exceptAll(vectors).count() == 0 and vectors.exceptAll(back).count() == 0
    customers = read_table(spark, data_dir("sf0.001"), "customers")
    cpath = path_join(new_workspace(spark, "json-nulls"), "customers")
    files.write_json(customers, cpath)
    line = spark.read.text(cpath).first()[0]
    assert all(f'"{c}":' in line for c in customers.columns)


def test_snapshot_reads_prune_dates(spark):
    root = new_workspace(spark, "prune")
    df = spark.createDataFrame([(1,)], "id int")
    for day in (dt.date(2024, 1, 1), dt.date(2024, 1, 2)):
        write_snapshot(df, root, "t", day)
    one = read_snapshots(spark, root, "t", df.schema).where(F.col("execution_date") == F.lit(dt.date(2024, 1, 2)))
    assert one.count() == 1
    assert "PartitionFilters: [isnotnull(execution_date" in plan_text(one)


def test_version_picks_read_only_needed_columns(spark):
    df = sales.revenue_by_customer(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "ship_address" not in text and "customer_id" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_line_numbering_is_not_a_single_partition_window(spark):
    rows = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    numbered = assign_surrogate_keys(rows, "sk", 0, [F.col("v")], group_col="g", buckets=16)
    text = plan_text(numbered)
    # The only unpartitioned window runs over the per-bucket count table, behind a broadcast.
    assert "hashpartitioning(_grp" in text
    assert text.count("SinglePartition") <= 1


def test_numbered_groups_come_in_spans_of_ids(spark):
    rows = spark.range(0, 1000, 1, 4).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    numbered = assign_surrogate_keys(rows, "sk", 0, [F.col("v")], group_col="g", buckets=64, tasks=tasks_for(1_000_000))
    spans = sorted((r.first, r.last, r.n) for r in numbered.groupBy(F.spark_partition_id()).agg(
        F.min("sk").alias("first"), F.max("sk").alias("last"), F.count("*").alias("n")).collect())
    assert len(spans) == 4 and all(last - first + 1 == n < 400 for first, last, n in spans)


def test_report_is_sorted_before_its_amounts_are_computed(spark):
    orders = spark.range(9).selectExpr("id AS order_id", "'A' AS customer_id", "current_date() AS order_date",
                                       "current_date() AS shipped_date")
    stored = spark.range(9).selectExpr("id AS order_id", "1 AS product_id", "CAST(2 AS decimal(10,2)) AS unit_price",
                                       "3 AS quantity", "CAST(0.5 AS decimal(4,2)) AS discount")
    report = priced_report(orders, stored)
    assert "total_amount" not in plan_text(report).split("rangepartitioning", 1)[1]
    assert [(r.order_id, float(r.total_amount)) for r in report.collect()] == [(k, 3.0) for k in range(9)]


def test_csv_head_keeps_file_order(spark):
    rows = [(i, 100 - i, float(i), 1.0, 0.0) for i in range(50)]
    df = spark.createDataFrame(rows, "order_id long, product_id int, unit_price double, quantity double, "
                                     "discount double")
    path = path_join(new_workspace(spark, "head"), "feed")
    files.write_csv(df, path, single_file=True)
    from daybook.plans.specs import FEED_SCHEMA
    head = files.csv_head(spark, path, 3, FEED_SCHEMA).collect()
    assert [tuple(r) for r in head] == rows[:3]


def test_row_cap(spark, tmp_path):
    from daybook.plans import jobs
    from tests.builders import write_tables
    customers = spark.createDataFrame([(f"C{i}", f"Name {i}") for i in range(5)], "customer_id string, company_name string")
    folder = write_tables(spark, str(tmp_path / "src"), customers=customers)
    assert [jobs.capped_extract(spark, folder, cap).count() for cap in (3, 0, None)] == [3, 0, 5]
    assert jobs.capped_extract(spark, folder, 0).columns == ["customer_id", "company_name"]
