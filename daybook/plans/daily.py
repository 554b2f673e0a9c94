"""The daily job: snapshot, load orders, load lines, publish.

``DailyJob`` runs the five tasks for one logical date in order and stops at
the first failure, as the scheduler's task chain does:

1. ``extract_postgres_data``  -- snapshot every table of the source database;
2. ``extract_csv_data``        -- snapshot the order-line feed delivered for the date;
3. ``load_orders_to_warehouse``-- upsert the date's order extract;
4. ``load_order_details_to_warehouse`` -- append the date's lines as one load;
5. ``log_execution_results``   -- write the summary (JSON) and priced report (CSV).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.specs import DAILY_TASKS, FEED_SCHEMA
from daybook.plans.warehouse import (
    Warehouse,
    as_date,
    as_utc,
    load_order_details,
    load_orders,
    metrics_row,
    priced_report,
    write_report,
    write_summary,
)
from daybook.session import path_join
from daybook.sources import catalog
from daybook.sources.snapshots import read_snapshot, write_snapshot


def snapshot_all_tables(spark: SparkSession, database: str, snapshot_root: str, logical_date) -> DataFrame:
    """Snapshot every table of a catalog database under ``logical_date``.

    Each table is written whole, as it is now, replacing only that date; the row count comes from an observation on the write. Stops at
    the first table that fails. Returns (table_name, row_count).
    """
    counts = []
    for name in catalog.list_tables(spark, database):
        counts.append((name, write_snapshot(catalog.current_table(spark, database, name), snapshot_root, name, logical_date)))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def feed_to_snapshot(feed: DataFrame, snapshot_root: str, logical_date,
                     table: str = "order_details") -> int:
    """Store the feed rows delivered for ``logical_date`` as that date's snapshot, unchanged."""
    rows = feed.where(F.col("execution_date") == F.lit(as_date(logical_date))).select(*FEED_SCHEMA.fieldNames())
    return write_snapshot(rows, snapshot_root, table, logical_date)


class TaskFailed(RuntimeError):
    def __init__(self, task: str, cause: Exception):
        super().__init__(f"{task} failed: {cause}")
        self.task = task
        self.cause = cause


class DailyJob:
    """The daily job over one workspace folder (snapshots, warehouse, reports)."""

    def __init__(self, spark: SparkSession, source_database: str, order_extracts: DataFrame,
                 feed: DataFrame, root: str, session_time_zone: str = "UTC"):
        self.spark = spark
        self.source_database = source_database
        self.order_extracts = order_extracts
        self.feed = feed
        self.root = root
        self.snapshot_root = path_join(root, "snapshots")
        self.reports_root = path_join(root, "reports")
        self.warehouse = Warehouse(spark, path_join(root, "warehouse"))
        self.session_time_zone = session_time_zone

    def extract_postgres_data(self, logical_date, now=None) -> DataFrame:
        return snapshot_all_tables(self.spark, self.source_database, self.snapshot_root, logical_date)

    def extract_csv_data(self, logical_date, now=None) -> int:
        return feed_to_snapshot(self.feed, self.snapshot_root, logical_date)

    def load_orders_to_warehouse(self, logical_date, now=None) -> int:
        extract = self.order_extracts.where(F.col("execution_date") == F.lit(as_date(logical_date)))
        return load_orders(self.warehouse, extract, logical_date)

    def load_order_details_to_warehouse(self, logical_date, now=None, keys=None) -> DataFrame:
        feed = read_snapshot(self.spark, self.snapshot_root, "order_details", logical_date,
                             schema=FEED_SCHEMA, with_position=True)
        return load_order_details(self.warehouse, feed, logical_date, now=now, keys=keys)

    def log_execution_results(self, logical_date, now=None) -> DataFrame:
        orders = self.warehouse.orders.read()
        lines = self.warehouse.lines.read()
        summary = write_summary(metrics_row(orders, lines, logical_date, now, self.session_time_zone),
                                self.reports_root, logical_date)
        write_report(priced_report(orders, lines), self.reports_root, logical_date)
        return summary

    def run_task(self, task: str, logical_date, now=None):
        if task not in DAILY_TASKS:
            raise ValueError(f"unknown task {task}")
        try:
            return getattr(self, task)(logical_date, now=now)
        except Exception as exc:
            raise TaskFailed(task, exc) from exc

    def run(self, logical_date, now: dt.datetime | None = None, tasks: list[str] | None = None) -> DataFrame:
        """Run the tasks in order: all five by default, none for an empty list. The first failure stops the run."""
        now = as_utc(now)
        wanted = set(DAILY_TASKS if tasks is None else tasks)
        result = None
        for task in DAILY_TASKS:
            if task in wanted:
                result = self.run_task(task, logical_date, now)
        return result
