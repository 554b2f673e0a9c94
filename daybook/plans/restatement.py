"""How the priced report changes over time, from one table of its rows with their validity.

A row of the report pairs a stored line with the version of its order that is in force. It
is in the reports from the date on which both are there (``since``) until the order's next
version comes (``until``). So any number of reports follows from one join of lines and
versions, without building them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.values import line_amount
from daybook.operators.surrogate import tasks_for
from daybook.plans.jobs import Workspace
from daybook.plans.specs import ORDER_COLUMNS, REPORT_SCHEMA
from daybook.plans.warehouse import as_date


def report_rows(ws: Workspace, last) -> DataFrame:
    """Rows of all reports up to the date ``last``, with ``since`` and ``until`` (exclusive, null: still there)."""
    outcome = ws.load_through(last)
    versions = ws.spark.read.parquet(outcome.versions_path).select(*ORDER_COLUMNS, "valid_from", "valid_to")
    lines = ws.warehouse.lines.read(with_load=True).where("order_id IS NOT NULL").select(
        "order_id", "product_id", "unit_price", "quantity", "discount",
        F.to_date(F.substring_index("load_id", ".", 1)).alias("loaded"))
    # Report rows seldom repeat, so a task that groups them holds nearly all it gets: it gets a bounded number.
    tasks = tasks_for(versions.count() + lines.count())
    pairs = (versions.repartition(tasks, "order_id").join(lines.repartition(tasks, "order_id"), "order_id")
             .where("valid_to IS NULL OR loaded < valid_to"))
    return pairs.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields[:-1]],
                        line_amount().alias("total_amount"), F.greatest("valid_from", "loaded").alias("since"),
                        F.col("valid_to").alias("until"))


def drift(rows: DataFrame, before, after) -> DataFrame:
    """Distinct rows whose number of copies differs between the reports of two dates.

    Copies are counted, not joined, so rows that occur many times in both cost one group each.
    """
    def there(date):
        d = F.lit(as_date(date))
        return (F.col("since") <= d) & (F.col("until").isNull() | (F.col("until") > d))

    return (rows.where(there(before) | there(after)).groupBy(*REPORT_SCHEMA.names)
            .agg(F.count_if(there(before)).alias("copies_before"), F.count_if(there(after)).alias("copies_after"))
            .where("copies_before != copies_after").orderBy("order_id"))


def restatement(rows: DataFrame, closings: list) -> DataFrame:
    """Revenue by closing report and order month, and its change since the closing report before.

    Each row enters at the first closing date from ``since`` on and leaves at the first one from
    ``until`` on. These changes are summed by closing date and order month; the reports'
    totals are the running sums of the changes.
    """
    dates = F.array(*[F.lit(as_date(d)) for d in sorted(closings)])

    def first_closing(column: str):
        return F.array_min(F.filter(dates, lambda d: d >= F.col(column)))

    amount = F.coalesce("total_amount", F.lit(0).cast("decimal(27,4)"))
    spans = rows.select(F.trunc("order_date", "month").alias("order_month"), amount.alias("amount"),
                        first_closing("since").alias("enters"), first_closing("until").alias("leaves"))
    moves = spans.where("enters IS NOT NULL AND NOT enters <=> leaves").select("order_month", F.explode(F.array(
        F.struct(F.col("enters").alias("closing"), F.lit(1).alias("lines"), F.col("amount").alias("change")),
        F.struct(F.col("leaves").alias("closing"), F.lit(-1).alias("lines"), (-F.col("amount")).alias("change")))).alias("move"))
    changes = (moves.select("order_month", "move.*").where("closing IS NOT NULL").groupBy("order_month", "closing")
               .agg(F.sum("lines").alias("lines"), F.sum("change").cast("decimal(38,4)").alias("change")))
    # Months without a change still are in the report; there are at most (months x closing dates) of these rows.
    grid = changes.select("order_month").distinct().select("order_month", F.explode(dates).alias("closing")).alias("g")
    full = grid.join(changes.alias("c"), F.expr("g.order_month <=> c.order_month AND g.closing = c.closing"), "left").select(
        "g.*", F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("change", F.lit(0)).cast("decimal(38,4)").alias("change"))
    so_far = Window.partitionBy("order_month").orderBy("closing").rowsBetween(Window.unboundedPreceding, 0)
    return full.select(F.trunc("closing", "month").alias("report_month"), "order_month",
                       F.sum("lines").over(so_far).alias("lines"),
                       F.sum("change").over(so_far).cast("decimal(38,4)").alias("revenue"), "change").where("lines > 0")


def report_drift(spark: SparkSession, folder: str, before="2024-01-31", after="2024-02-29") -> DataFrame:
    """The rows of the priced report that changed between the reports of two dates, by order."""
    return drift(report_rows(Workspace(spark, folder, "drift"), after), before, after)


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each order month's revenue in every month's closing report, and how it changed since the last one."""
    ws = Workspace(spark, folder, "restatement")
    closings = [r[0] for r in ws.snapshots.groupBy(F.trunc("execution_date", "month")).agg(
        F.max("execution_date").alias("closing")).select("closing").collect()]  # one for each month
    return restatement(report_rows(ws, max(closings)), closings)
