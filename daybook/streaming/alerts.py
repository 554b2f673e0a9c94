"""Alerts for orders that are past their required date and not shipped, from streamed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.dedup import earliest_extracted
from daybook.operators.joins import join_dimension
from daybook.session import path_join
from daybook.sources.tables import LoadTable
from daybook.streaming.state import StreamState, split_last_date

OPEN = "order_id long, execution_date date, customer_id string, required_date date, shipped_date date"
RECENT = OPEN + ", extracted_at timestamp"
ALERTS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("alert_date", T.DateType()),
                       T.StructField("customer_id", T.StringType()), T.StructField("required_date", T.DateType())])


def advance(waiting: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pass over the dates of ``rows``: the orders that still wait to ship afterwards, and the alerts on the way.

    An order waits with its last version and falls due on the first date of the stream after its
    required date, unless another version has come by then. It needs no row of its own that day.
    """
    dates = sorted(r[0] for r in rows.select("execution_date").distinct().collect())  # the days of a micro-batch
    day = earliest_extracted(rows, ["order_id", "execution_date"], cols=["customer_id", "required_date", "shipped_date"])
    versions = waiting.unionByName(day.select(*waiting.columns)).withColumn(
        "next", F.lead("execution_date").over(Window.partitionBy("order_id").orderBy("execution_date")))
    passed = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    due = F.array_min(F.filter(passed, lambda d: (d >= F.col("execution_date")) & (d > F.col("required_date"))
                               & (F.col("next").isNull() | (d < F.col("next")))))
    versions = versions.withColumn("alert_date", F.when(F.col("shipped_date").isNull(), due))
    alerts = versions.where("alert_date IS NOT NULL").groupBy("order_id").agg(
        F.min(F.struct("alert_date", "customer_id", "required_date")).alias("first")).select("order_id", "first.*")
    still = versions.where("next IS NULL AND alert_date IS NULL AND shipped_date IS NULL AND required_date IS NOT NULL")
    return still.select(*waiting.columns), alerts


def unless_stored(old: DataFrame, new: DataFrame) -> DataFrame:
    """Those new rows whose order has no stored one yet.

    The stored rows are looked through where they lie, for the orders of the new ones only.
    """
    there = join_dimension(old.select("order_id"), new.select("order_id"), "order_id", "left_semi")
    return new.join(there, "order_id", "left_anti")


class OverdueAlerts:
    """One alert for each order, on the first date on which it was overdue.

    Only orders that wait to ship are carried from batch to batch, and the rows of the latest
    date, which is judged once the next one begins. Each batch adds its new alerts to those stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.state = StreamState(spark, path_join(root, "state"), waiting=OPEN, recent=RECENT)
        self.stored = LoadTable(spark, path_join(root, "alerts"), ALERTS, "batch")

    def start(self, extracts: DataFrame, checkpoint: str) -> StreamingQuery:
        """Read the extracts to their present end; a later start goes on from the checkpoint."""
        return (extracts.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        recent = self.state.read("recent", batch_id)
        over, latest, _ = split_last_date(recent.unionByName(batch.where("order_id IS NOT NULL").select(*recent.columns)))
        waiting, alerts = advance(self.state.read("waiting", batch_id), over)
        alerts = alerts.persist()
        earlier = self.stored.read(with_load=True).where(F.col("batch").cast("long") < batch_id)
        self.stored.write_load(unless_stored(earlier, alerts), str(batch_id))
        self.state.write(batch_id, waiting=waiting, recent=latest)
        alerts.unpersist()

    def alerts(self) -> DataFrame:
        """All alerts up to the latest date, as far as its rows have come."""
        _, last = advance(self.state.read("waiting"), self.state.read("recent"))
        stored = self.stored.read()
        return stored.unionByName(unless_stored(stored, last))
