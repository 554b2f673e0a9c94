"""Ready-to-run jobs over a folder of input tables.

Each job reads the trading company's tables from ``folder`` (one Parquet
dataset per table, ``<folder>/<name>.parquet``), writes what it produces
under a fresh folder in the session's shared folder, and returns a DataFrame.
Jobs that need "the warehouse after the daily runs up to date D" build it with
the one-pass range load (``backfill.run_range``) rather than date by date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.dedup import earliest_extracted, keep_first
from daybook.operators.upsert import upsert_by_key
from daybook.plans import backfill
from daybook.plans.daily import DailyJob, feed_to_snapshot
from daybook.plans.daily import snapshot_all_tables as snapshot_database
from daybook.plans.specs import (
    DAILY_TASKS,
    FEED_COLUMNS,
    FEED_SCHEMA,
    SOURCE_TABLES,
    SUMMARY_SCHEMA,
    read_feed,
    read_table,
)
from daybook.plans.warehouse import (
    Warehouse,
    as_date,
    as_utc,
    loadable_lines,
    metrics_row,
    priced_report,
    write_report,
    write_summary,
)
from daybook.plans.warehouse import load_order_details as load_lines
from daybook.plans.warehouse import load_orders as upsert_orders
from daybook.session import new_workspace, path_join
from daybook.sources import catalog, files, fs
from daybook.sources.snapshots import read_snapshot
from daybook.sources.tables import VersionedTable


def session_tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def extract_dates(snapshots: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last extract date, from one aggregate."""
    row = snapshots.agg(F.min("execution_date"), F.max("execution_date")).first()
    return row[0], row[1]


class Workspace:
    """Inputs from one folder and outputs under one fresh shared folder."""

    def __init__(self, spark: SparkSession, folder: str, label: str, root: str | None = None):
        self.spark = spark
        self.folder = folder
        self.root = root or new_workspace(spark, label)
        self.snapshots = read_table(spark, folder, "order_snapshots")
        self.feed = read_feed(spark, folder)
        self.warehouse = Warehouse(spark, path_join(self.root, "warehouse"))
        self.reports_root = path_join(self.root, "reports")
        self._first = None
        self._last = None

    def span(self) -> tuple[dt.date, dt.date]:
        if self._first is None:
            self._first, self._last = extract_dates(self.snapshots)
        return self._first, self._last

    def resolve(self, logical_date) -> dt.date:
        return as_date(logical_date) if logical_date is not None else self.span()[1]

    def load_range(self, first, last, now=None, keys=None, snapshots=None, feed=None):
        """Bring the warehouse through the daily loads of [first, last]; no-op for an empty range."""
        first, last = as_date(first), as_date(last)
        if last < first:
            return None
        return backfill.run_range(self.spark, self.warehouse,
                                  self.snapshots if snapshots is None else snapshots,
                                  self.feed if feed is None else feed,
                                  first, last, now=now, keys=keys,
                                  stage_root=new_workspace(self.spark, "stage"),
                                  session_time_zone=session_tz(self.spark))

    def load_through(self, logical_date, now=None, keys=None):
        """The warehouse after the daily runs of every extract date up to ``logical_date``."""
        first, _ = self.span()
        return self.load_range(first, logical_date, now=now, keys=keys)

    def load_before(self, logical_date, now=None, keys=None):
        return self.load_through(as_date(logical_date) - dt.timedelta(days=1), now=now, keys=keys)

    def daily_job(self) -> DailyJob:
        database = catalog.register_parquet_database(self.spark, self.folder, SOURCE_TABLES)
        return DailyJob(self.spark, database, self.snapshots, self.feed, self.root,
                        session_time_zone=session_tz(self.spark))


# Warehouse loads and reports


def load_orders(spark: SparkSession, folder: str, logical_date=None) -> DataFrame:
    """The warehouse orders table after the daily order loads up to and including the date."""
    ws = Workspace(spark, folder, "load-orders")
    d = ws.resolve(logical_date)
    backfill.run_orders_range(ws.warehouse, ws.snapshots, ws.span()[0], d - dt.timedelta(days=1))
    upsert_orders(ws.warehouse, ws.snapshots.where(F.col("execution_date") == F.lit(d)), d)
    return ws.warehouse.orders.read()


def load_order_details(spark: SparkSession, folder: str, logical_date=None,
                       now: dt.datetime | None = None) -> DataFrame:
    """The lines stored by the date's load, on the warehouse of the daily runs before it."""
    ws = Workspace(spark, folder, "load-lines")
    d = ws.resolve(logical_date)
    ws.load_before(d, now=now)
    upsert_orders(ws.warehouse, ws.snapshots.where(F.col("execution_date") == F.lit(d)), d)
    feed_to_snapshot(ws.feed, path_join(ws.root, "snapshots"), d)
    feed = read_snapshot(spark, path_join(ws.root, "snapshots"), "order_details", d,
                         schema=FEED_SCHEMA, with_position=True)
    return load_lines(ws.warehouse, feed, d, now=now)


def load_order_details_retry(spark: SparkSession, folder: str, failed="2024-01-17", retried="2024-01-20",
                             now: dt.datetime | None = dt.datetime(2024, 12, 21, 13, 17)) -> DataFrame:
    """Load the lines of a date whose load failed, after the daily runs have gone on to the date ``retried``.

    The feed comes again without the rows that still can't load. Returns the lines that the retry
    stores, with the highest id stored before it; none if the date's load hadn't failed.
    """
    ws = Workspace(spark, folder, "retry-lines")
    d = as_date(failed)
    outcome = ws.load_through(retried, now=now)
    last_id = ws.warehouse.lines.read().agg(F.max("order_detail_id").alias("previous_max_id")).first()[0]
    feed = ws.feed.where(F.col("execution_date") == F.lit(d))
    if outcome is not None and d in outcome.completed:
        stored = ws.warehouse.lines.read().limit(0)
    else:
        stored = load_lines(ws.warehouse, loadable_lines(ws.warehouse, feed), d, now=now)
    return stored.withColumn("previous_max_id", F.lit(last_id).cast("long"))


def run_metrics(spark: SparkSession, folder: str, logical_date=None,
                now: dt.datetime | None = None) -> DataFrame:
    """The run summary for the date, written as one JSON object under it."""
    ws = Workspace(spark, folder, "run-metrics")
    d = ws.resolve(logical_date)
    ws.load_through(d, now=now)
    summary = metrics_row(ws.warehouse.orders.read(), ws.warehouse.lines.read(), d, now, session_tz(spark))
    return write_summary(summary, ws.reports_root, d)


def orders_with_details(spark: SparkSession, folder: str, logical_date=None) -> DataFrame:
    """The priced order-line report for the date, written as CSV under it."""
    ws = Workspace(spark, folder, "report")
    d = ws.resolve(logical_date)
    ws.load_through(d)
    return write_report(priced_report(ws.warehouse.orders.read(), ws.warehouse.lines.read()),
                        ws.reports_root, d)


def orders_without_lines(spark: SparkSession, folder: str, logical_date=None) -> DataFrame:
    """Stored orders with no stored line: in total_orders, absent from the priced report."""
    ws = Workspace(spark, folder, "orders-without-lines")
    ws.load_through(ws.resolve(logical_date))
    lines = ws.warehouse.lines.read().where(F.col("order_id").isNotNull()).select("order_id")
    return ws.warehouse.orders.read().join(lines, "order_id", "left_anti")


def warehouse_integrity_audit(spark: SparkSession, folder: str, logical_date=None) -> DataFrame:
    """Duplicate order ids, duplicate line ids, orphan lines, null-order lines and stored lines."""
    ws = Workspace(spark, folder, "audit")
    ws.load_through(ws.resolve(logical_date))
    orders = ws.warehouse.orders.read()
    lines = ws.warehouse.lines.read()
    dup_orders = orders.groupBy("order_id").count().where(F.col("count") > 1).select(
        F.count(F.lit(1)).alias("duplicate_order_ids"))
    dup_lines = lines.groupBy("order_detail_id").count().where(F.col("count") > 1).select(
        F.count(F.lit(1)).alias("duplicate_line_ids"))
    orphans = (lines.where(F.col("order_id").isNotNull())
               .join(orders.select("order_id").distinct(), "order_id", "left_anti")
               .select(F.count(F.lit(1)).alias("orphan_lines")))
    counts = lines.agg(F.count_if(F.col("order_id").isNull()).alias("null_order_lines"),
                       F.count(F.lit(1)).alias("stored_lines"))
    return one_row([dup_orders, dup_lines, orphans, counts]).select(
        *[F.col(c).cast("long") for c in ["duplicate_order_ids", "duplicate_line_ids", "orphan_lines",
                                          "null_order_lines", "stored_lines"]])


def one_row(frames: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates with distinct columns into one row, by stacking, not joining."""
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def reload_lines_idempotent(spark: SparkSession, folder: str, logical_date=None,
                            now: dt.datetime | None = None) -> DataFrame:
    """Keyed loads of every date up to the date, then the date again: the reload adds nothing."""
    ws = Workspace(spark, folder, "keyed-lines")
    d = ws.resolve(logical_date)
    outcome = ws.load_through(d, now=now, keys=FEED_COLUMNS)
    if outcome is not None and d in outcome.completed:
        feed_to_snapshot(ws.feed, path_join(ws.root, "snapshots"), d)
        feed = read_snapshot(spark, path_join(ws.root, "snapshots"), "order_details", d,
                             schema=FEED_SCHEMA, with_position=True)
        load_lines(ws.warehouse, feed, d, now=now, keys=FEED_COLUMNS, load_id=f"{d}.2")
    return ws.warehouse.lines.read().select(*FEED_COLUMNS)


# The daily job and its range forms


def daily_run(spark: SparkSession, folder: str, logical_date=None,
              now: dt.datetime | None = None) -> DataFrame:
    """The whole daily job for the date, on the warehouse of the daily runs before it."""
    ws = Workspace(spark, folder, "daily-run")
    d = ws.resolve(logical_date)
    ws.load_before(d, now=now)
    return ws.daily_job().run(d, now=now)


def backfill_range(spark: SparkSession, folder: str, start=None, end=None,
                   now: dt.datetime | None = None) -> DataFrame:
    """Reprocess [start, end] in one pass; one summary row per date whose run completes."""
    ws = Workspace(spark, folder, "backfill")
    first, last = ws.span()
    start = as_date(start) if start is not None else first
    end = as_date(end) if end is not None else last
    ws.load_before(start, now=now)
    outcome = ws.load_range(start, end, now=now)
    if outcome is None:
        return spark.createDataFrame([], "execution_date string, total_orders long, total_order_details long")
    backfill.publish_range_reports(spark, ws.warehouse, outcome, ws.reports_root)
    return files.read_json(spark, path_join(ws.reports_root, "execution_results"), SUMMARY_SCHEMA).select(
        "execution_date", "total_orders", "total_order_details")


def finished_dates(task_runs: DataFrame) -> DataFrame:
    """Logical dates whose summary task succeeded, in any try."""
    return (task_runs.where((F.col("task_id") == "log_execution_results") & (F.col("state") == "success"))
            .select(F.col("logical_date")).distinct())


def pending_dates(task_runs: DataFrame, start, end) -> DataFrame:
    """Every date in [start, end] that has not finished, including dates never run."""
    days = task_runs.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("logical_date"))
    return days.join(finished_dates(task_runs), "logical_date", "left_anti")


def catch_up(spark: SparkSession, folder: str, start=None, end=None,
             now: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Find the unfinished dates in [start, end] and process them in date order.

    A new warehouse first receives the finished dates (as the scheduler's earlier
    runs left it), then the pending ones; both passes use the range load with
    the inputs restricted to their dates, so a date outside the pass has no
    extract and is skipped. Dates are recorded as finished once their summaries and
    reports are written. A later call with the same ``root`` reads that record and
    goes on with the same warehouse, so it finds only dates that failed or are new.
    """
    ws = Workspace(spark, folder, "catch-up", root)
    task_runs = read_table(spark, folder, "task_runs")
    first, last = ws.span()
    start = as_date(start) if start is not None else first
    end = as_date(end) if end is not None else last
    record = path_join(ws.root, "finished_dates")
    pending = pending_dates(task_runs, start, end)
    if fs.has_data_files(spark, record):
        pending = pending.join(spark.read.parquet(record), "logical_date", "left_anti")
    days = sorted(r["logical_date"] for r in pending.collect())  # at most one for each day of the range

    def load(dates: list[dt.date], since: dt.date):
        own = F.col("execution_date").isin(dates)
        return ws.load_range(since, end, now=now, snapshots=ws.snapshots.where(own), feed=ws.feed.where(own))

    if not ws.warehouse.orders.exists():
        load([r["logical_date"] for r in finished_dates(task_runs).collect()], first)
    outcome = load(days, start) if days else None
    if outcome is not None and outcome.completed:
        number = len(fs.list_subdirs(spark, ws.reports_root)) + 1
        backfill.publish_range_reports(spark, ws.warehouse, outcome, path_join(ws.reports_root, f"catch-up-{number}"))
        spark.createDataFrame([(d,) for d in outcome.completed], "logical_date date").write.mode("append").parquet(record)
    return spark.createDataFrame([(d,) for d in days], "logical_date date")


def resume_daily_run(spark: SparkSession, folder: str, logical_date=None,
                     now: dt.datetime | None = None) -> DataFrame:
    """Restart the date's stopped run: rerun, in order, every task whose last try did not succeed.

    The tasks that did succeed are replayed first to rebuild what the stopped
    run left behind; a partial lines load of the date has a fixed load id, so
    the rerun replaces it rather than adding to it.
    """
    task_runs = read_table(spark, folder, "task_runs")
    if logical_date is None:
        logical_date = task_runs.agg(F.max("logical_date")).first()[0]
    d = as_date(logical_date)
    plan = task_plan(task_runs, d)
    ws = Workspace(spark, folder, "resume")
    ws.load_before(d, now=now)
    job = ws.daily_job()
    rows = plan.collect()  # five rows, one per task
    rerun = {r["task_id"] for r in rows if r["rerun"]}
    done = [t for t in DAILY_TASKS if t not in rerun]
    job.run(d, now=now, tasks=done)
    job.run(d, now=now, tasks=[t for t in DAILY_TASKS if t in rerun])
    return plan


def task_plan(task_runs: DataFrame, logical_date) -> DataFrame:
    """The five tasks of the date with the state of their last try and whether to rerun."""
    tasks = task_runs.sparkSession.createDataFrame([(t, i) for i, t in enumerate(DAILY_TASKS)],
                                                   "task_id string, _pos int")
    last = (task_runs.where(F.col("logical_date") == F.lit(as_date(logical_date)))
            .groupBy("task_id").agg(F.max_by("state", "try_number").alias("last_state")))
    return (tasks.join(last, "task_id", "left")
            .select("task_id", "last_state",
                    (~F.coalesce(F.col("last_state") == "success", F.lit(False))).alias("rerun"), "_pos")
            .orderBy("_pos").drop("_pos"))


# Extracts and exports


def snapshot_all_tables(spark: SparkSession, folder: str, logical_date=None) -> DataFrame:
    """Snapshot every source table under the date; one row per table with the rows written."""
    ws_root = new_workspace(spark, "snapshots")
    database = catalog.register_parquet_database(spark, folder, SOURCE_TABLES)
    if logical_date is None:
        logical_date = extract_dates(read_table(spark, folder, "order_snapshots"))[1]
    return snapshot_database(spark, database, path_join(ws_root, "snapshots"), logical_date)


def csv_to_snapshot(spark: SparkSession, folder: str, logical_date=None) -> DataFrame:
    """Store the feed delivered for the date as its snapshot; return the snapshot's rows."""
    ws_root = new_workspace(spark, "feed-snapshot")
    feed = read_table(spark, folder, "order_lines")
    if logical_date is None:
        logical_date = extract_dates(read_table(spark, folder, "order_snapshots"))[1]
    feed_to_snapshot(feed, path_join(ws_root, "snapshots"), logical_date)
    return read_snapshot(spark, path_join(ws_root, "snapshots"), "order_details", logical_date,
                         schema=FEED_SCHEMA)


def export_jsonl(spark: SparkSession, database: str, target_root: str) -> DataFrame:
    """Write every table of a catalog database as JSON Lines with explicit nulls; count the lines."""
    from pyspark.sql import Observation
    counts = []
    for name in catalog.list_tables(spark, database):
        obs = Observation(f"lines_{name}")
        df = catalog.current_table(spark, database, name).observe(obs, F.count(F.lit(1)).alias("n"))
        files.write_json(df, path_join(target_root, name))
        counts.append((name, int(obs.get["n"])))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def db_to_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Export every source table to JSON Lines; one row per table with the lines written."""
    database = catalog.register_parquet_database(spark, folder, SOURCE_TABLES)
    return export_jsonl(spark, database, path_join(new_workspace(spark, "jsonl"), "export"))


def manifest_entry(manifest: DataFrame, entity: str):
    """The manifest row of one entity (entity names are unique)."""
    rows = manifest.where(F.col("entity") == entity).select("entity", "path", "keys").collect()
    if not rows:
        raise KeyError(f"entity {entity} is not in the manifest")
    return rows[0]


def upsert_entity(target: VersionedTable, data: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``data`` into ``target`` on ``keys`` (null equal to null); returns the new content."""
    target.ensure()
    if keys:
        batch = keep_first(data, keys, [F.lit(1)])
        merged = upsert_by_key(target.read(), batch, keys, null_safe=True)
    else:
        merged = target.read().unionByName(data.select(*target.read().columns))
    target.commit(merged)
    return target.read()


def load_entity(spark: SparkSession, manifest: DataFrame, entity: str = "order_details") -> DataFrame:
    """Load the CSV files at an entity's manifest path into a target table, upserting on its manifest
    keys; twice, to show that a reload adds nothing."""
    entry = manifest_entry(manifest, entity)
    keys = list(entry["keys"])
    data = delivered_feed(spark, entry["path"])
    target = VersionedTable(spark, path_join(new_workspace(spark, "entity"), entity), FEED_SCHEMA)
    upsert_entity(target, data, keys)
    return upsert_entity(target, data, keys)


def load_entities(spark: SparkSession, manifest: DataFrame, schemas: dict, runs: int = 2) -> DataFrame:
    """Load the CSV files of every manifest entity into its own table, as each of ``runs`` daily runs does.

    ``schemas`` has the columns of each entity. Rows are upserted on the manifest's keys; an
    entity without keys has all its rows appended in every run. Returns, for each entity, the
    rows of its files and those of its table after the last run.
    """
    root, counts = new_workspace(spark, "entities"), []
    for entry in manifest.select("entity", "path", "keys").collect():  # a row for each file to load
        data = files.read_csv(spark, entry["path"], schemas[entry["entity"]])
        table = VersionedTable(spark, path_join(root, entry["entity"]), data.schema)
        for _ in range(runs):
            upsert_entity(table, data, list(entry["keys"]))
        counts.append((entry["entity"], data.count(), table.read().count()))
    return spark.createDataFrame(counts, "entity string, rows_read long, rows_stored long")


def capped_extract(spark: SparkSession, folder: str, cap: int | None = 3,
                   table: str = "customers") -> DataFrame:
    """At most ``cap`` unchanged rows of a source table; ``None`` gives all rows."""
    df = read_table(spark, folder, table)
    return df if cap is None else df.limit(cap)


def first_row_per_order(spark: SparkSession, folder: str, logical_date=None) -> DataFrame:
    """One date's order extract with one whole row per order: the earliest extracted."""
    snapshots = read_table(spark, folder, "order_snapshots")
    d = as_date(logical_date) if logical_date is not None else extract_dates(snapshots)[1]
    return earliest_extracted(snapshots.where(F.col("execution_date") == F.lit(d)), ["order_id"])


def delivered_feed(spark: SparkSession, csv_path: str) -> DataFrame:
    """Every row of a delivered order-line CSV feed, read with its declared schema."""
    return files.read_csv(spark, csv_path, FEED_SCHEMA)


def lines_per_order(spark: SparkSession, folder: str, logical_date=None) -> DataFrame:
    """Every stored order with the number of its stored lines, 0 for orders that have none."""
    ws = Workspace(spark, folder, "lines-per-order")
    ws.load_through(ws.resolve(logical_date))
    counts = ws.warehouse.lines.read().where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count("*").alias("lines"))
    return ws.warehouse.orders.read().select("order_id").join(counts, "order_id", "left").fillna(0, ["lines"])


def feed_head(spark: SparkSession, csv_path: str, n: int = 3) -> DataFrame:
    """The first ``n`` data rows of a delivered order-line CSV feed, in file order."""
    return files.csv_head(spark, csv_path, n, FEED_SCHEMA)
