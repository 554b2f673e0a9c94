"""The warehouse and its single-date loads, summary and priced report.

* ``load_orders``        -- project one date's order extract, keep the earliest
  extracted row per order, and upsert it by ``order_id``, which rewrites only the key ranges it touches.
* ``load_order_details`` -- convert one date's feed rows to warehouse types,
  check the whole batch (overflow, unknown orders) before writing anything,
  number the rows above every stored id, and write them as one load.
* ``run_metrics``        -- distinct orders and stored lines, with the date and clock.
* ``orders_with_details``-- one priced row per stored line joined to its order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.text import iso_timestamp
from daybook.functions.values import (
    fits_decimal,
    fits_int,
    line_amount,
    to_decimal,
    to_rounded_int,
)
from daybook.operators.dedup import earliest_extracted
from daybook.operators.joins import join_dimension
from daybook.operators.surrogate import assign_surrogate_keys, buckets_for
from daybook.operators.upsert import insert_skip_conflicts, upsert_by_key
from daybook.plans.specs import (
    CUSTOMER_ID_LIMIT,
    FEED_COLUMNS,
    LINES_SCHEMA,
    ORDER_COLUMNS,
    ORDERS_SCHEMA,
    REPORT_SCHEMA,
    SUMMARY_SCHEMA,
)
from daybook.session import path_join
from daybook.sources import files
from daybook.sources.snapshots import MissingSnapshot
from daybook.sources.tables import KeyRangeTable, LoadTable


class LoadError(RuntimeError):
    """A batch broke a warehouse rule; nothing of it was written."""


def date_text(d) -> str:
    if isinstance(d, (dt.date, dt.datetime)):
        return d.strftime("%Y-%m-%d")
    return str(d)


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def as_utc(now: dt.datetime | None) -> dt.datetime:
    now = now or utc_now()
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(dt.timezone.utc)


class Warehouse:
    """The two warehouse tables under one root folder; orders lie in ranges of ``2 ** range_bits`` ids."""

    def __init__(self, spark: SparkSession, root: str, range_bits: int = 20):
        self.spark = spark
        self.root = root
        self.orders = KeyRangeTable(spark, path_join(root, "warehouse_orders"), ORDERS_SCHEMA, "order_id", range_bits)
        self.lines = LoadTable(spark, path_join(root, "warehouse_order_details"), LINES_SCHEMA)

    def ensure(self) -> None:
        """Create both tables when missing; existing ones are left alone."""
        self.orders.ensure()
        self.lines.ensure()


def order_batch(extract: DataFrame) -> DataFrame:
    """One row per order of an extract: the earliest extracted, projected to the warehouse columns."""
    first = earliest_extracted(extract, ["order_id"], cols=ORDER_COLUMNS[1:])
    return first.select(F.col("order_id").cast("long"), "customer_id", "order_date", "shipped_date")


def order_batch_problems() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_ids"),
        F.count_if(F.char_length("customer_id") > CUSTOMER_ID_LIMIT).alias("long_ids"),
    ]


def load_orders(warehouse: Warehouse, extract: DataFrame, logical_date) -> int:
    """Upsert one date's order extract; returns the new table version.

    Fails, writing nothing, when the date has no extract, or when a row has a
    null order_id or a customer_id over 50 characters.
    """
    stats = extract.agg(*order_batch_problems()).first()
    if stats["rows"] == 0:
        raise MissingSnapshot(f"no order extract for {date_text(logical_date)}")
    if stats["null_ids"] or stats["long_ids"]:
        raise LoadError(f"order batch {date_text(logical_date)}: {stats['null_ids']} null order ids, "
                        f"{stats['long_ids']} customer ids over {CUSTOMER_ID_LIMIT} characters")
    warehouse.ensure()
    return warehouse.orders.merge(order_batch(extract), lambda old, new: upsert_by_key(old, new, ["order_id"]))


def line_fits() -> Column:
    """Whether all values of a feed row fit the warehouse's types."""
    return fits_decimal("unit_price", 10, 2) & fits_int("quantity") & fits_decimal("discount", 4, 2)


def loadable_lines(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """The feed rows that a load accepts: their values fit, and their order, if they name one, is known."""
    fitting = feed.where(line_fits())
    named = fitting.where("order_id IS NOT NULL")
    known = join_dimension(warehouse.orders.read().select("order_id"), named.select("order_id").distinct(),
                           "order_id", "left_semi")
    return named.join(known, "order_id", "left_semi").unionByName(fitting.where("order_id IS NULL"))


def convert_lines(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Feed rows in warehouse types, with ``_fits`` false when a value overflows its type.

    Prices become DECIMAL(10,2), discounts DECIMAL(4,2) and quantities INT, each
    rounded half away from zero; null and NaN become null and always fit.
    """
    keep = [c for c in (keep or []) if c in feed.columns]
    return feed.select(
        F.col("order_id").cast("long").alias("order_id"),
        F.col("product_id").cast("int").alias("product_id"),
        to_decimal("unit_price", 10, 2).alias("unit_price"),
        to_rounded_int("quantity").alias("quantity"),
        to_decimal("discount", 4, 2).alias("discount"),
        line_fits().alias("_fits"),
        *keep,
    )


POSITION_COLUMNS = ["_src_file", "_src_row"]


def line_order(df: DataFrame) -> list[Column]:
    """A repeatable total order for numbering lines: file position when known, else all values."""
    if all(c in df.columns for c in POSITION_COLUMNS):
        return [F.col(c) for c in POSITION_COLUMNS]
    return [F.col(c) for c in FEED_COLUMNS]


def load_order_details(warehouse: Warehouse, feed: DataFrame, logical_date,
                       now: dt.datetime | None = None, keys: list[str] | None = None,
                       load_id: str | None = None) -> DataFrame:
    """Append one date's feed rows as one load and return the rows it stored.

    The whole batch is checked first, in one job: any value that overflows its
    type, or any non-null order_id that is not in the orders table, fails the
    batch and nothing is written. With ``keys`` the load skips rows whose key is
    already stored or earlier in the batch (null equal to null); without, every
    row is appended, repeats included. ``load_id`` names the load; writing the
    same load id again replaces it, so a retried load is never stored twice.
    """
    warehouse.ensure()
    load_id = load_id or f"{date_text(logical_date)}.1"
    conv = convert_lines(feed, keep=POSITION_COLUMNS)
    # Only the orders the batch names are looked up: their ids, when few enough, are broadcast
    # and the orders table is filtered where it lies.
    wanted = conv.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    known = (join_dimension(warehouse.orders.read().select("order_id"), wanted, "order_id", "left_semi")
             .withColumn("_known", F.lit(True)))
    # Lines without an order stay out of the join, where they would all meet in one task.
    checked = conv.where(F.col("order_id").isNotNull()).join(known, "order_id", "left").unionByName(
        conv.where(F.col("order_id").isNull()), allowMissingColumns=True)
    stats = checked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("_fits")).alias("overflow"),
        F.count_if(F.col("order_id").isNotNull() & F.col("_known").isNull()).alias("unknown_order"),
    ).first()
    if stats["overflow"] or stats["unknown_order"]:
        raise LoadError(f"line batch {date_text(logical_date)}: {stats['overflow']} values overflow, "
                        f"{stats['unknown_order']} lines name an unknown order")
    stored = warehouse.lines.read(with_load=True)
    others = stored.where(F.col("load_id") != F.lit(load_id))
    rows = conv.drop("_fits")
    if keys:
        rows = insert_skip_conflicts(others.select(*keys), rows, keys, order_by=line_order(rows))
    base = others.agg(F.max("order_detail_id")).first()[0] or 0
    numbered = assign_surrogate_keys(rows, "order_detail_id", base, line_order(rows),
                                     buckets=buckets_for(stats["rows"]))
    processed = as_utc(now).date()
    out = numbered.select(*[c for c in LINES_SCHEMA.fieldNames() if c != "processed_date"],
                          F.lit(processed).alias("processed_date"))
    warehouse.lines.write_load(out, load_id)
    return (warehouse.lines.read(with_load=True)
            .where(F.col("load_id") == F.lit(load_id)).drop("load_id"))


def metrics_row(orders: DataFrame, lines: DataFrame, logical_date, now: dt.datetime | None,
                session_time_zone: str = "UTC") -> DataFrame:
    """The run summary as one row, from one aggregate over both tables.

    total_orders counts distinct order ids, orders without lines included;
    total_order_details counts stored lines with a non-null order_id. The two
    inputs are stacked and counted in one pass, without a join.
    """
    stacked = (orders.select(F.col("order_id").alias("_o"), F.lit(None).cast("long").alias("_l"))
               .unionByName(lines.select(F.lit(None).cast("long").alias("_o"), F.col("order_id").alias("_l"))))
    return stacked.agg(
        F.lit(date_text(logical_date)).alias("execution_date"),
        F.count_distinct("_o").cast("long").alias("total_orders"),
        F.count("_l").cast("long").alias("total_order_details"),
        iso_timestamp(F.lit(as_utc(now)), session_time_zone).alias("execution_timestamp"),
    )


def priced_report(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per stored line with a non-null order_id joined to its order, sorted by order."""
    stored = lines.where(F.col("order_id").isNotNull()).select(
        "order_id", "product_id", "unit_price", "quantity", "discount")
    joined = orders.select(*ORDER_COLUMNS).join(stored, "order_id", "inner")
    # Amounts are added to the sorted rows, so that the sort neither moves nor computes them twice.
    return joined.orderBy(F.col("order_id").asc_nulls_last()).select(
        *[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields if f.name != "total_amount"],
        line_amount().alias("total_amount"),
    )


def summary_path(reports_root: str, logical_date) -> str:
    return path_join(reports_root, "execution_results", f"date={date_text(logical_date)}")


def report_path(reports_root: str, logical_date) -> str:
    return path_join(reports_root, "orders_with_details", f"date={date_text(logical_date)}")


def write_summary(summary: DataFrame, reports_root: str, logical_date) -> DataFrame:
    """Write the summary row as one JSON object under the date and return it as read back."""
    path = summary_path(reports_root, logical_date)
    files.write_json(summary.select(*SUMMARY_SCHEMA.fieldNames()), path, single_file=True)
    return files.read_json(summary.sparkSession, path, SUMMARY_SCHEMA)


def write_report(report: DataFrame, reports_root: str, logical_date) -> DataFrame:
    """Write the priced report as CSV with a header under the date; return it as read back, sorted."""
    path = report_path(reports_root, logical_date)
    files.write_csv(report, path)
    return (files.read_csv(report.sparkSession, path, REPORT_SCHEMA)
            .orderBy(F.col("order_id").asc_nulls_last()))
