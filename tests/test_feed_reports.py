"""Reports on the order-line feed."""

from __future__ import annotations

from pyspark.sql import functions as F

from daybook.plans import feed
from tests.builders import day, lines, write_tables


def test_equal_lines_are_counted_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed, "ROWS_PER_TASK", 100)
    rows = [(k, k % 7, 1.0, 1.0, 0.0, day(1)) for k in range(1000)]
    rows += [(None, 1, float("nan"), None, 0.0, day(n)) for n in (1, 2, 2)] + [(5, 5, 1.0, 1.0, -0.0, day(3))]
    folder = write_tables(spark, f"{tmp_path}/tables", order_lines=lines(spark, rows))
    dealt = feed.by_order_and_product(spark.read.parquet(f"{folder}/order_lines.parquet"))
    sizes = [r[0] for r in dealt.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert len(sizes) == 11 and max(sizes) < 150
    found = {(r.order_id, r.copies, r.dates, r.first_date, r.last_date)
             for r in feed.duplicate_feed_lines(spark, folder).collect()}
    assert found == {(None, 3, 2, day(1), day(2)), (5, 2, 2, day(1), day(3))}
    stats = {r.execution_date: (r.feed_rows, r.distinct_lines) for r in feed.daily_feed_stats(spark, folder).collect()}
    assert stats == {day(1): (1001, 1001), day(2): (2, 1), day(3): (1, 1)}
