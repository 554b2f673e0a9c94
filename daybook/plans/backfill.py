"""Reprocess a range of logical dates as one set of Spark jobs.

Running the daily job date after date costs a few jobs per date and rereads
the warehouse each time. The same end state follows from set operations over
the whole range at once:

* an orders batch of date d passes when it has no null order_id and no
  over-long customer_id; its day version of an order is the earliest
  extracted row; the warehouse keeps each order's latest passing day version;
* an order is known from the first passing date it appears on (or before the
  range, when already stored);
* a line batch of date d passes when its orders batch passed, no value
  overflows, and every non-null order_id is known on or before d; a date
  completes when both its batches pass;
* stored lines are the rows of completed dates, numbered above the stored ids,
  date by date;
* the summary after date d is a running sum of newly known orders and of
  stored lines.

Everything is grouped by date or order id, so the work spreads over the
cluster; only per-date tables (bounded by the number of days in the range)
are broadcast or brought to the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.text import iso_timestamp
from daybook.functions.values import line_amount
from daybook.operators.dedup import earliest_extracted, latest_version
from daybook.operators.surrogate import assign_surrogate_keys, buckets_for, tasks_for
from daybook.operators.upsert import insert_skip_conflicts, upsert_by_key
from daybook.plans.specs import (
    CUSTOMER_ID_LIMIT,
    FEED_COLUMNS,
    LINES_SCHEMA,
    ORDER_COLUMNS,
    REPORT_SCHEMA,
    SUMMARY_SCHEMA,
)
from daybook.plans.warehouse import (
    POSITION_COLUMNS,
    Warehouse,
    as_date,
    as_utc,
    convert_lines,
    date_text,
    line_order,
)
from daybook.session import path_join
from daybook.sources import files


@dataclass
class DateStatus:
    """What happened to one date of the range."""

    date: dt.date
    has_extract: bool
    orders_ok: bool
    lines_ok: bool
    new_orders: int
    stored_lines: int

    @property
    def completed(self) -> bool:
        return self.has_extract and self.orders_ok and self.lines_ok


@dataclass
class RangeOutcome:
    statuses: list[DateStatus]
    summaries: DataFrame      # one row per completed date
    versions_path: str        # day versions of the orders loaded by the range
    orders_version_before: int | None  # orders table version the range started from

    @property
    def completed(self) -> list[dt.date]:
        return [s.date for s in self.statuses if s.completed]


def passing_batches(snapshots: DataFrame, first: dt.date, last: dt.date) -> tuple[DataFrame, DataFrame]:
    """Per-date status of the orders batches, and the extract rows of those that pass."""
    in_range = snapshots.where(F.col("execution_date").between(F.lit(first), F.lit(last)))
    status = in_range.groupBy("execution_date").agg(
        F.count_if(F.col("order_id").isNull()
                   | (F.char_length("customer_id") > CUSTOMER_ID_LIMIT)).alias("_bad"))
    ok_dates = status.where(F.col("_bad") == 0).select("execution_date")
    return status, in_range.join(F.broadcast(ok_dates), "execution_date")


def run_orders_range(warehouse: Warehouse, snapshots: DataFrame, first, last) -> None:
    """Apply only the order loads of every date in [first, last] to ``warehouse``, in one pass."""
    first, last = as_date(first), as_date(last)
    if last < first:
        return
    _, passing = passing_batches(snapshots, first, last)
    orders = latest_version(passing, cols=ORDER_COLUMNS[1:]).select(*ORDER_COLUMNS)
    warehouse.orders.merge(orders, lambda old, new: upsert_by_key(old, new, ["order_id"]))


def day_versions(snapshots: DataFrame, first: dt.date, last: dt.date) -> tuple[DataFrame, DataFrame]:
    """Per-date status of the orders batches, and the day versions of passing batches.

    The day version of an order on a date is its earliest extracted row. Each
    carries ``valid_to`` (the order's next passing date) and ``first_date``
    (its first passing date in the range). Rows are shuffled once, by
    order_id; both windows reuse that partitioning.
    """
    status, passing = passing_batches(snapshots, first, last)
    day = earliest_extracted(passing.repartition("order_id"),["order_id", "execution_date"], cols=ORDER_COLUMNS[1:])
    by_order = Window.partitionBy("order_id").orderBy("execution_date")
    whole = by_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    versions = day.select(
        F.col("order_id").cast("long").alias("order_id"),
        F.col("execution_date").alias("valid_from"),
        F.lead("execution_date").over(by_order).alias("valid_to"),
        F.min("execution_date").over(whole).alias("first_date"),
        "customer_id", "order_date", "shipped_date",
    )
    return status, versions


def run_range(spark: SparkSession, warehouse: Warehouse, snapshots: DataFrame, feed: DataFrame,
              first, last, now: dt.datetime | None = None, keys: list[str] | None = None,
              stage_root: str | None = None, session_time_zone: str = "UTC") -> RangeOutcome:
    """Apply the daily loads of every date in [first, last] to ``warehouse`` in one pass.

    ``snapshots`` are the order extracts (all dates), ``feed`` the order-line
    feed with ``execution_date`` and, ideally, file positions. The warehouse
    ends as the daily runs of those dates, in order, would leave it.
    """
    first, last = as_date(first), as_date(last)
    now = as_utc(now)
    warehouse.lines.ensure()
    stage_root = stage_root or path_join(warehouse.root, "_stage", f"{first}_{last}")

    # Orders: day versions of the passing batches, written once to cut the lineage.
    status, versions = day_versions(snapshots, first, last)
    versions_path = path_join(stage_root, "order_versions")
    versions.write.mode("overwrite").parquet(versions_path)
    versions = spark.read.parquet(versions_path)

    version_before = (warehouse.orders.versions() or [None])[-1]
    stored_orders = warehouse.orders.read(version_before)
    stored_lines = warehouse.lines.read(with_load=True)
    has_stored = version_before is not None and stored_orders.limit(1).count() > 0
    has_stored_lines = bool(warehouse.lines.loads()) and stored_lines.limit(1).count() > 0

    latest = versions.where(F.col("valid_to").isNull())
    known = latest.select("order_id", "first_date")
    if has_stored:
        before = first - dt.timedelta(days=1)
        known = (known.unionByName(stored_orders.select("order_id", F.lit(before).alias("first_date")))
                 .groupBy("order_id").agg(F.min("first_date").alias("first_date")))

    # Lines: convert, check against the orders known by each date, and find the dates that pass.
    in_range = feed.where(F.col("execution_date").between(F.lit(first), F.lit(last)))
    conv = convert_lines(in_range, keep=["execution_date"] + POSITION_COLUMNS)
    # The check needs no more of a line than its order and date, so only these meet the orders.
    slim = conv.select("order_id", "execution_date", "_fits")
    with_order = slim.where(F.col("order_id").isNotNull()).join(known, "order_id", "left")
    without_order = slim.where(F.col("order_id").isNull()).withColumn("first_date", F.lit(None).cast("date"))
    flagged = with_order.unionByName(without_order).withColumn(
        "_bad", ~F.col("_fits") | (F.col("order_id").isNotNull()
                                   & (F.col("first_date").isNull()
                                      | (F.col("first_date") > F.col("execution_date")))))
    line_status = flagged.groupBy("execution_date").agg(
        F.count_if("_bad").alias("_bad"), F.count("order_id").alias("_nonnull"), F.count("*").alias("_rows"))
    new_orders = known.where(F.col("first_date") >= F.lit(first)).groupBy(
        F.col("first_date").alias("execution_date")).agg(F.count(F.lit(1)).alias("_new"))

    # Per-date status: at most one row per day of the range, so it is brought to the driver.
    per_date = (status.join(line_status.withColumnRenamed("_bad", "_line_bad"), "execution_date", "full")
                .join(new_orders, "execution_date", "full").collect())
    by_date = {r["execution_date"]: r for r in per_date}
    statuses = []
    for r in sorted(by_date.values(), key=lambda r: r["execution_date"]):
        statuses.append(DateStatus(
            date=r["execution_date"],
            has_extract=r["_bad"] is not None,
            orders_ok=r["_bad"] == 0,
            lines_ok=(r["_line_bad"] or 0) == 0,
            new_orders=int(r["_new"] or 0),
            stored_lines=int(r["_nonnull"] or 0),
        ))
    completed = [s.date for s in statuses if s.completed]

    # Orders table: latest passing version per order, over the stored ones.
    warehouse.orders.merge(latest.select(*ORDER_COLUMNS), lambda old, new: upsert_by_key(old, new, ["order_id"]))

    # Lines of completed dates, numbered above every stored id, date by date.
    rows = conv.where(F.col("execution_date").isin(completed)).drop("_fits")
    if "_src_file" in rows.columns:
        # Each line is sorted with its position; a number takes less room there than a path.
        rows = rows.withColumn("_src_file", F.xxhash64("_src_file"))
    # A rerun replaces the loads of its dates, so their lines neither block nor count as stored.
    loads = [f"{d}.1" for d in completed]
    replaced = {}
    if has_stored_lines and loads:
        replaced = {r["load_id"]: r["count"] for r in stored_lines.where(
            F.col("load_id").isin(loads) & F.col("order_id").isNotNull()).groupBy("load_id").count().collect()}
    if keys:
        others = stored_lines.where(~F.col("load_id").isin(loads)) if loads else stored_lines
        rows = insert_skip_conflicts(others.select(*keys), rows, keys,
                                     order_by=[F.col("execution_date")] + line_order(rows))
    base = (stored_lines.agg(F.max("order_detail_id")).first()[0] or 0) if has_stored_lines else 0
    numbered = assign_surrogate_keys(rows, "order_detail_id", base, line_order(rows),
                                     group_col="execution_date",
                                     buckets=buckets_for(max([r["_rows"] or 0 for r in per_date], default=0)),
                                     tasks=tasks_for(sum(r["_rows"] or 0 for r in per_date)))
    out = numbered.select(*[c for c in LINES_SCHEMA.fieldNames() if c != "processed_date"],
                          F.lit(now.date()).alias("processed_date"),
                          F.concat(F.date_format("execution_date", "yyyy-MM-dd"), F.lit(".1")).alias("load_id"))
    if completed:
        warehouse.lines.write_loads(out, loads)

    # Summaries after each completed date: running sums over the per-date counts.
    start_orders = stored_orders.count() if has_stored else 0
    start_lines = stored_lines.where(F.col("order_id").isNotNull()).count() if has_stored_lines else 0
    if keys and completed:
        per_date_lines = dict(
            (r[0], r[1]) for r in numbered.where(F.col("order_id").isNotNull())
            .groupBy("execution_date").count().collect())
    else:
        per_date_lines = {s.date: s.stored_lines for s in statuses if s.completed}
    rows_out, total_orders, total_lines = [], start_orders, start_lines
    for s in statuses:
        total_orders += s.new_orders if (s.has_extract and s.orders_ok) else 0
        if s.completed:
            total_lines += per_date_lines.get(s.date, 0) - replaced.get(f"{s.date}.1", 0)
            rows_out.append((date_text(s.date), total_orders, total_lines))
    summaries = spark.createDataFrame(
        rows_out, "execution_date string, total_orders long, total_order_details long")
    summaries = summaries.withColumn("execution_timestamp",
                                     iso_timestamp(F.lit(now), session_time_zone))
    return RangeOutcome(statuses=statuses, summaries=summaries, versions_path=versions_path,
                        orders_version_before=version_before if has_stored else None)


def publish_range_reports(spark: SparkSession, warehouse: Warehouse, outcome: RangeOutcome,
                          reports_root: str, compression: str | None = "gzip") -> None:
    """Write each completed date's summary (JSON) and priced report (CSV), two jobs in all.

    The report of date d joins the lines stored by d with each order's version
    in force at d. Lines and versions are joined on order_id first (a few pairs
    per order); only then is each pair expanded to the completed dates it
    covers, so nothing is multiplied by the number of dates before the join.
    The output is partitioned by date and sorted by order within each date:
    the pairs are sorted before they are expanded, and each task writes the
    files of all dates side by side, so the many expanded rows are never sorted.
    A range holds one whole report per date, so the CSV files are compressed
    by default (``compression=None`` writes plain text).
    """
    completed = outcome.completed
    if not completed:
        return
    files.write_json(outcome.summaries.withColumn("date", F.col("execution_date")),
                     path_join(reports_root, "execution_results"), partition_by=["date"])
    dates = F.array(*[F.lit(d) for d in completed])
    versions = spark.read.parquet(outcome.versions_path).select(*ORDER_COLUMNS, "valid_from", "valid_to")
    if outcome.orders_version_before is not None:
        # Orders stored before the range are in force until their first version in it.
        firsts = versions.groupBy("order_id").agg(F.min("valid_from").alias("valid_to"))
        earlier = (warehouse.orders.read(outcome.orders_version_before)
                   .join(firsts, "order_id", "left")
                   .select(*ORDER_COLUMNS, F.lit(None).cast("date").alias("valid_from"), "valid_to"))
        versions = earlier.unionByName(versions)
    lines = warehouse.lines.read(with_load=True).where(F.col("order_id").isNotNull()).select(
        "order_id", "product_id", "unit_price", "quantity", "discount",
        # Loads stored before the range ran are there from its first date on.
        F.when(F.col("load_id").isin([f"{d}.1" for d in completed]),
               F.to_date(F.substring_index(F.col("load_id"), ".", 1))).otherwise(F.lit(min(completed))).alias("_loaded"))
    # Pair each line with the versions of its order that are in force on or after its load,
    # then expand each pair to the completed dates it covers.
    pairs = versions.join(lines, "order_id").where(
        F.col("valid_to").isNull() | (F.col("_loaded") < F.col("valid_to")))
    # Range-partition the pairs by order (a few rows per order) before expanding them: each
    # task then writes, for every date, one file covering its own span of orders.
    pairs = pairs.repartitionByRange("order_id").sortWithinPartitions("order_id")
    start = F.greatest(F.coalesce(F.col("valid_from"), F.col("_loaded")), F.col("_loaded"))
    report = pairs.select(
        F.explode(F.filter(dates, lambda d: (d >= start)
                           & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))).alias("date"),
        *[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields if f.name != "total_amount"],
        line_amount().alias("total_amount"))
    with files.open_together(spark, len(completed)):
        (report.write.mode("overwrite").options(**files.CSV_OPTIONS)
         .option("compression", compression or "none").partitionBy("date")
         .csv(path_join(reports_root, "orders_with_details")))
