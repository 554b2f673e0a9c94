"""The load rules on small tables built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybook.plans import backfill
from daybook.plans.daily import feed_to_snapshot
from daybook.plans.warehouse import (
    LoadError,
    Warehouse,
    load_order_details,
    load_orders,
    metrics_row,
    priced_report,
    write_report,
    write_summary,
)
from daybook.sources.snapshots import MissingSnapshot, read_snapshot, write_snapshot
from tests.builders import day, lines, order, snapshots

NOW = dt.datetime(2024, 12, 21, 13, 17, 50, 644577, tzinfo=dt.timezone.utc)

# The three order lines of the golden case, loaded again and again.
GOLDEN_ORDERS = [
    (10248, day(1), dt.datetime(2024, 1, 2, 1), "VINET", 5, dt.date(1996, 7, 4), dt.date(1996, 8, 1),
     dt.date(1996, 7, 16), 3, 32.38, "Vins et alcools Chevalier", "59 rue de l'Abbaye", "Reims", None, "51100", "France"),
    (10249, day(1), dt.datetime(2024, 1, 2, 1), "TOMSP", 6, dt.date(1996, 7, 5), dt.date(1996, 8, 16),
     dt.date(1996, 7, 10), 1, 11.61, "Toms Spezialitäten", "Luisenstr. 48", "Münster", None, "44087", "Germany"),
    (10250, day(1), dt.datetime(2024, 1, 2, 1), "HANAR", 4, dt.date(1996, 7, 8), dt.date(1996, 8, 5),
     dt.date(1996, 7, 12), 2, 65.83, "Hanari Carnes", "Rua do Paço, 67", "Rio de Janeiro", "RJ", "05454-876", "Brazil"),
]
GOLDEN_LINES = [(10248, 11, 14.0, 12.0, 0.0, day(1)), (10248, 42, 9.8, 10.0, 0.0, day(1)),
                (10248, 72, 34.8, 5.0, 0.0, day(1))]


def srt(rows):
    """Rows in a stable order, nulls included."""
    return sorted(rows, key=lambda r: [(v is None, str(v)) for v in r])


def fresh(spark, tmp_path, name="wh") -> Warehouse:
    wh = Warehouse(spark, str(tmp_path / name))
    wh.ensure()
    return wh


def feed_of(spark, rows):
    return lines(spark, rows).drop("execution_date")


@pytest.mark.parametrize("loads,orders,details,total", [(1, 3, 3, 440), (7, 3, 21, 3080), (26, 3, 78, 11440)])
def test_golden_reloads_append(spark, tmp_path, loads, orders, details, total):
    wh = fresh(spark, tmp_path)
    load_orders(wh, snapshots(spark, GOLDEN_ORDERS), day(1))
    for i in range(loads):
        load_order_details(wh, feed_of(spark, GOLDEN_LINES), day(1), now=NOW, load_id=f"{day(1)}.{i + 1}")
    m = metrics_row(wh.orders.read(), wh.lines.read(), day(1), NOW).first()
    assert (m["total_orders"], m["total_order_details"]) == (orders, details)
    report = priced_report(wh.orders.read(), wh.lines.read())
    assert report.agg(F.sum("total_amount")).first()[0] == Decimal(total)
    ids = [r[0] for r in wh.lines.read().select("order_detail_id").collect()]
    assert sorted(ids) == list(range(1, details + 1))


def test_keyed_reload_adds_nothing(spark, tmp_path):
    wh = fresh(spark, tmp_path)
    load_orders(wh, snapshots(spark, GOLDEN_ORDERS), day(1))
    keys = ["order_id", "product_id", "unit_price", "quantity", "discount"]
    load_order_details(wh, feed_of(spark, GOLDEN_LINES), day(1), now=NOW, keys=keys, load_id="a")
    added = load_order_details(wh, feed_of(spark, GOLDEN_LINES), day(1), now=NOW, keys=keys, load_id="b")
    assert added.count() == 0 and wh.lines.read().count() == 3


def test_retried_load_replaces_itself(spark, tmp_path):
    wh = fresh(spark, tmp_path)
    load_orders(wh, snapshots(spark, GOLDEN_ORDERS), day(1))
    load_order_details(wh, feed_of(spark, GOLDEN_LINES), day(1), now=NOW)
    load_order_details(wh, feed_of(spark, GOLDEN_LINES), day(1), now=NOW)
    assert wh.lines.read().count() == 3


def test_first_row_wins_within_a_batch_and_nulls_overwrite(spark, tmp_path):
    wh = fresh(spark, tmp_path)
    load_orders(wh, snapshots(spark, [order(1, 1, "A", shipped=day(1)), order(2, 1, "X")]), day(1))
    batch = [order(1, 2, "B", minute=5), order(1, 2, "A2", minute=1, shipped=None), order(3, 2, "Z")]
    load_orders(wh, snapshots(spark, batch), day(2))
    rows = {r["order_id"]: r for r in wh.orders.read().collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["customer_id"] == "A2" and rows[1]["shipped_date"] is None
    assert rows[2]["customer_id"] == "X"


def test_missing_extract_and_long_customer_id_fail(spark, tmp_path):
    wh = fresh(spark, tmp_path)
    with pytest.raises(MissingSnapshot):
        load_orders(wh, snapshots(spark, []), day(1))
    with pytest.raises(LoadError):
        load_orders(wh, snapshots(spark, [order(1, 1, "C" * 51)]), day(1))
    assert wh.orders.read().count() == 0


def test_orphan_or_overflow_fails_whole_batch(spark, tmp_path):
    wh = fresh(spark, tmp_path)
    load_orders(wh, snapshots(spark, GOLDEN_ORDERS), day(1))
    with pytest.raises(LoadError):
        load_order_details(wh, feed_of(spark, [GOLDEN_LINES[0], (99999, 1, 1.0, 1.0, 0.0, day(1))]), day(1), now=NOW)
    with pytest.raises(LoadError):
        load_order_details(wh, feed_of(spark, [(10248, 3, 12.5, 4.0, 100.0, day(1))]), day(1), now=NOW)
    with pytest.raises(LoadError):
        load_order_details(wh, feed_of(spark, [(10248, 5, 123456789.5, 1.0, 0.0, day(1))]), day(1), now=NOW)
    assert wh.lines.read().count() == 0


def test_conversion_rounds_half_away_from_zero(spark, tmp_path):
    wh = fresh(spark, tmp_path)
    load_orders(wh, snapshots(spark, GOLDEN_ORDERS), day(1))
    odd = [(10248, 1, 1.005, 2.5, -0.125, day(1)), (10248, 2, float("nan"), -2.5, None, day(1)),
           (None, 3, 9.99, 3.0, 0.15, day(1)), (10249, 4, 9.99, 3.0, 0.15, day(1))]
    stored = {r["product_id"]: r for r in load_order_details(wh, feed_of(spark, odd), day(1), now=NOW).collect()}
    assert (stored[1]["unit_price"], stored[1]["quantity"], stored[1]["discount"]) == (
        Decimal("1.01"), 3, Decimal("-0.13"))
    assert stored[2]["unit_price"] is None and stored[2]["quantity"] == -3 and stored[2]["discount"] is None
    assert stored[3]["order_id"] is None and stored[1]["processed_date"] == dt.date(2024, 12, 21)
    report = {r["product_id"]: r for r in priced_report(wh.orders.read(), wh.lines.read()).collect()}
    assert 3 not in report and report[4]["total_amount"] == Decimal("25.4745")
    assert report[2]["total_amount"] is None
    m = metrics_row(wh.orders.read(), wh.lines.read(), day(1), NOW).first()
    assert m["total_order_details"] == 3 and m["execution_timestamp"] == "2024-12-21T13:17:50.644577+00:00"


def test_empty_warehouse_reports_zeros(spark, tmp_path):
    wh = fresh(spark, tmp_path)
    m = metrics_row(wh.orders.read(), wh.lines.read(), day(1), NOW).first()
    assert (m["total_orders"], m["total_order_details"]) == (0, 0)
    assert priced_report(wh.orders.read(), wh.lines.read()).count() == 0


def test_summary_json_and_report_csv_round_trip(spark, tmp_path):
    wh = fresh(spark, tmp_path)
    awkward = [order(7, 1, ' "Quoted", padded  ', shipped=day(2)),
               order(8, 1, "Åsa, Ørn\nnew line")]
    load_orders(wh, snapshots(spark, awkward), day(1))
    load_order_details(wh, feed_of(spark, [(7, 1, 2.0, 1.0, 0.0, day(1)), (8, 1, 3.0, 1.0, 0.0, day(1))]),
                       day(1), now=NOW)
    root = str(tmp_path / "reports")
    back = write_report(priced_report(wh.orders.read(), wh.lines.read()), root, day(1)).collect()
    assert [r["customer_id"] for r in back] == [' "Quoted", padded  ', "Åsa, Ørn\nnew line"]
    summary = write_summary(metrics_row(wh.orders.read(), wh.lines.read(), day(1), NOW), root, day(1))
    folder = os.path.join(root, "execution_results", f"date={day(1)}")
    text = [open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".json")]
    assert set(json.loads(text[0])) == {"execution_date", "total_orders", "total_order_details", "execution_timestamp"}
    assert summary.first()["execution_date"] == "2024-01-01"


def test_snapshot_rerun_replaces_one_date_and_keeps_schema(spark, tmp_path):
    root = str(tmp_path / "snap")
    rows = lines(spark, [(1, 1, 1.0, 1.0, 0.0, day(1))] * 3 + [(2, 2, 2.0, 2.0, 0.0, day(2))])
    assert feed_to_snapshot(rows, root, day(1)) == 3
    assert feed_to_snapshot(rows, root, day(2)) == 1
    assert feed_to_snapshot(rows.where("false"), root, day(1)) == 0
    again = read_snapshot(spark, root, "order_details", day(1))
    assert again.count() == 0 and again.columns == ["order_id", "product_id", "unit_price", "quantity", "discount"]
    assert read_snapshot(spark, root, "order_details", day(2)).count() == 1
    with pytest.raises(MissingSnapshot):
        read_snapshot(spark, root, "order_details", day(3))


def test_snapshot_keeps_awkward_types(spark, tmp_path):
    df = spark.createDataFrame([(1, bytearray(b""), dt.date(1948, 12, 8), "  pad "), (2, None, None, None)],
                               "id int, picture binary, birth date, name string")
    root = str(tmp_path / "snap")
    write_snapshot(df, root, "employees", day(1))
    back = srt(read_snapshot(spark, root, "employees", day(1)).collect())
    assert back[0]["picture"] == bytearray(b"") and back[0]["birth"] == dt.date(1948, 12, 8)
    assert back[0]["name"] == "  pad " and back[1]["picture"] is None


def daily_runs(spark, wh, snaps, feed, dates):
    """The daily loads of ``dates`` one by one, a failing step stopping that date's run."""
    completed = []
    for d in dates:
        try:
            load_orders(wh, snaps.where(F.col("execution_date") == F.lit(d)), d)
            batch = feed.where(F.col("execution_date") == F.lit(d)).drop("execution_date")
            load_order_details(wh, batch, d, now=NOW)
        except (LoadError, MissingSnapshot):
            continue
        completed.append(d)
    return completed


def test_range_load_equals_daily_runs(spark, tmp_path):
    # Day 1: order 1; its line for order 2 is early (order 2 appears on day 2), so day 1's lines fail.
    # Day 3 has no extract. Day 4 updates order 1 to NULL shipping and adds a line with an overflow.
    snaps = snapshots(spark, [order(1, 1, "A", shipped=day(1)), order(2, 2, "B"), order(1, 2, "A"),
                              order(1, 2, "A-late", minute=9), order(1, 4, "A4"), order(3, 5, "C")])
    feed = lines(spark, [(1, 1, 1.0, 1.0, 0.0, day(1)), (2, 1, 1.0, 1.0, 0.0, day(1)),
                         (2, 2, 2.0, 2.0, 0.1, day(2)), (1, 2, 2.0, 2.0, 0.1, day(2)),
                         (None, 3, 3.0, 3.0, 0.0, day(2)), (2, 2, 2.0, 2.0, 0.1, day(2)),
                         (1, 4, 1.0, 1.0, 100.0, day(4)), (3, 5, 5.0, 1.0, 0.0, day(5)),
                         (1, 6, 6.0, 1.0, 0.0, day(6))])
    daily = fresh(spark, tmp_path, "daily")
    done = daily_runs(spark, daily, snaps, feed, [day(i) for i in range(1, 7)])
    assert done == [day(2), day(5)]
    ranged = fresh(spark, tmp_path, "range")
    outcome = backfill.run_range(spark, ranged, snaps, feed, day(1), day(6), now=NOW,
                                 stage_root=str(tmp_path / "stage"))
    assert outcome.completed == done
    assert srt(daily.orders.read().collect()) == srt(ranged.orders.read().collect())
    key = ["order_id", "product_id", "unit_price", "quantity", "discount"]
    assert srt(daily.lines.read().select(*key).collect()) == srt(ranged.lines.read().select(*key).collect())
    ids = sorted(r[0] for r in ranged.lines.read().select("order_detail_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    summaries = [tuple(r)[:3] for r in outcome.summaries.orderBy("execution_date").collect()]
    assert summaries == [("2024-01-02", 2, 3), ("2024-01-05", 3, 4)]
    backfill.publish_range_reports(spark, ranged, outcome, str(tmp_path / "reports"))
    from daybook.plans.specs import REPORT_SCHEMA
    from daybook.sources.files import read_csv
    day5 = read_csv(spark, str(tmp_path / "reports" / "orders_with_details" / f"date={day(5)}"), REPORT_SCHEMA)
    expected = priced_report(daily.orders.read(), daily.lines.read())
    assert srt(day5.collect()) == srt(expected.collect())
    day2 = read_csv(spark, str(tmp_path / "reports" / "orders_with_details" / f"date={day(2)}"), REPORT_SCHEMA)
    assert {r["customer_id"] for r in day2.collect()} == {"A", "B"}


def test_range_load_does_not_depend_on_partitions(spark, tmp_path):
    snaps = snapshots(spark, [order(i, 1 + i % 3, f"C{i % 7}") for i in range(40)])
    feed = lines(spark, [(i % 40, i, float(i), 1.0, 0.0, day(3)) for i in range(200)])
    outs = []
    for parts, name in ((1, "one"), (7, "seven")):
        wh = fresh(spark, tmp_path, name)
        backfill.run_range(spark, wh, snaps.repartition(parts), feed.repartition(parts), day(1), day(3),
                           now=NOW, stage_root=str(tmp_path / f"stage-{name}"))
        outs.append(srt(wh.lines.read().collect()))
    assert outs[0] == outs[1]
