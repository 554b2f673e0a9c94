"""Line loads with held and rejected lines: day by day, in one pass, and against hand-written rows."""

from __future__ import annotations

from decimal import Decimal

from daybook.plans.holding import HoldingLoad
from tests.builders import day, lines, order, snapshots

ORDERS = [order(1, 1), order(2, 3), order(1, 4), order(3, 4)]
FEED = [
    (1, 7, 2.345, 1.5, 0.0, day(1)), (1, 7, 2.345, 1.5, 0.0, day(1)),  # a repeat stays
    (2, 8, 1.0, 1.0, 0.1, day(1)),       # its order appears on day 3
    (None, 9, 1.0, None, 0.0, day(1)),   # no order to wait for
    (1, 5, 1.0, 1.0, 100.0, day(2)),     # no such discount fits
    (9, 5, 1.0, 1.0, 0.0, day(2)),       # its order never appears
    (3, 6, float("nan"), 1.0, 0.0, day(3)), (2, 6, 1.0, 1.0, 0.0, day(4))]
STORED = sorted([(1, 7, 1, 1), (1, 7, 1, 1), (2, 8, 1, 3), (None, 9, 1, 1), (3, 6, 3, 4), (2, 6, 4, 4)], key=str)


def state(job):
    stored = job.stored.read().collect()
    ids = [r.order_detail_id for r in sorted(stored, key=lambda r: (r.loaded_date, r.order_detail_id))]
    assert ids == sorted(set(ids))  # unique, and above every earlier date's
    return (sorted([(r.order_id, r.product_id, r.delivered_date.day, r.loaded_date.day) for r in stored], key=str),
            [tuple(r) for r in job.held_lines().collect()], [tuple(r) for r in job.rejected.read().collect()])


def test_one_pass_and_daily_loads_store_the_same(spark, tmp_path):
    extracts, feed = snapshots(spark, ORDERS), lines(spark, FEED)
    whole, daily = HoldingLoad(spark, str(tmp_path / "whole")), HoldingLoad(spark, str(tmp_path / "daily"))
    whole.load_all(extracts, feed)
    for d in map(day, (1, 2, 3, 3, 4, 4)):  # a date may run again
        daily.load_date(extracts.where(extracts.execution_date == d), feed.where(feed.execution_date == d), d)
    expected = STORED, [(9, 5, 1.0, 1.0, 0.0, day(2))], [(1, 5, 1.0, 1.0, 100.0, day(2))]
    assert state(whole) == expected and state(daily) == expected
    prices = {r.product_id: (r.unit_price, r.quantity) for r in whole.stored.read().collect()}
    assert prices[7] == (Decimal("2.35"), 2) and prices[6][1] == 1 and prices[9] == (Decimal("1.00"), None)


def test_no_lines(spark, tmp_path):
    job = HoldingLoad(spark, str(tmp_path))
    job.load_all(snapshots(spark, ORDERS), lines(spark, []))
    assert state(job) == ([], [], [])
