"""Alerts and joins over streamed extracts: any batch boundaries and restarts give the same rows."""

from __future__ import annotations

import pytest

from daybook.streaming.alerts import OverdueAlerts
from tests.builders import SNAPSHOT_SCHEMA, day, lines, order, snapshots

ORDERS = [
    order(1, 1, required=day(3)), order(2, 1, required=day(3)), order(3, 1, "late", minute=9, required=day(1)),
    order(3, 1, "first", minute=1, required=day(4)), order(2, 2, shipped=day(2), required=day(3)),
    order(4, 3, required=day(1)), order(3, 5, "other", required=day(20)), order(5, 5, required=day(5)),
    order(1, 6, shipped=day(6), required=day(3)), order(4, 6, required=day(1)), order(3, 7, required=day(2)),
    order(5, 7, required=day(6)), order(6, 7, required=None)]
# No extract came on day 4, so the orders due then are found on day 5.
ALERTS = {(1, day(5), "C1", day(3)), (4, day(3), "C1", day(1)), (3, day(7), "C1", day(2)), (5, day(6), "C1", day(5))}
CUTS = [[13], [3, 10], [5, 0, 5, 3]]


def batches(rows, cuts):
    at = 0
    for number, size in enumerate(cuts):
        yield number, rows[at:at + size]
        at += size


@pytest.mark.parametrize("cuts", CUTS)
def test_alerts_for_any_batches_and_replays(spark, tmp_path, cuts):
    for number, rows in batches(ORDERS, cuts):
        for _ in range(2):  # each batch is replayed, by a job that starts anew
            OverdueAlerts(spark, str(tmp_path)).process(snapshots(spark, rows), number)
    found = OverdueAlerts(spark, str(tmp_path)).alerts().collect()
    assert len(found) == len(ALERTS) and {tuple(r) for r in found} == ALERTS


def test_alerts_over_a_stream_that_goes_on(spark, tmp_path):
    job, source = OverdueAlerts(spark, str(tmp_path / "job")), str(tmp_path / "source")
    for _, rows in batches(ORDERS, [6, 7]):
        snapshots(spark, rows).coalesce(1).write.mode("append").parquet(source)
        extracts = spark.readStream.schema(SNAPSHOT_SCHEMA).parquet(source)
        assert job.start(extracts, str(tmp_path / "checkpoint")).awaitTermination(200)
        # An alert stands, though the order's date was still going on when it was first read.
        assert (4, day(3), "C1", day(1)) in {tuple(r) for r in job.alerts().collect()}
    assert {tuple(r) for r in job.alerts().collect()} == ALERTS
