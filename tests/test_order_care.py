"""Pruned extracts, allocated stock and repeated orders: small tables made up for the tests, and SQL on real ones."""

from __future__ import annotations

import pytest

from daybook.plans import jobs, repeats, retention, sql_text, stock
from daybook.sources.snapshots import read_snapshots, snapshot_folders, write_part
from tests.builders import SNAPSHOT_SCHEMA, day, lines, order, snapshots, write_tables
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


@pytest.mark.parametrize("job,sql", [(retention.prune_order_extracts, "retained_extracts"),
                                     (stock.allocate_stock, "allocate_stock"),
                                     (repeats.repeated_orders, "repeated_orders")], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, duck, job, sql):
    expected = duck("sf0.01").execute(sql_text(sql)).fetchall()
    assert expected
    assert_same_rows(rows_of(job(spark, data_dir("sf0.01"))), expected)


EXTRACTS = [order(1, 1), order(1, 2, minute=5), order(1, 2, "C2", minute=1), order(1, 2, "C3", minute=1), order(2, 1),
            order(3, 3), order(3, 3), order(1, 4), order(4, 5)]


def test_pruning_rewrites_only_dates_that_lose_rows(spark, tmp_path):
    root = str(tmp_path)
    write_part(snapshots(spark, EXTRACTS), root, "order_snapshots", "extract")
    folders = lambda: snapshot_folders(spark, root, "order_snapshots")
    before = folders()
    prune = lambda n: retention.prune_extracts(spark, root, SNAPSHOT_SCHEMA, day(n))
    assert prune(1) == []
    assert prune(4) == [day(1), day(2)]
    after = folders()
    assert [d for d in before if after[d] == before[d]] == [str(day(n)) for n in (3, 4, 5)]
    assert prune(4) == [] and folders() == after
    left = read_snapshots(spark, root, "order_snapshots", SNAPSHOT_SCHEMA)
    kept = sorted((r.order_id, r.execution_date, r.customer_id) for r in left.collect())
    assert kept == [(1, day(2), "C2"), (1, day(2), "C3"), (1, day(4), "C1"), (2, day(1), "C1"), (3, day(3), "C1"),
                    (3, day(3), "C1"), (4, day(5), "C1")]


def test_later_orders_loads_are_the_same_after_pruning(spark, tmp_path):
    rows = [r for r in EXTRACTS if r[3] != "C3"]  # without the tie, of which a load may take either
    whole = write_tables(spark, str(tmp_path / "whole"), order_snapshots=snapshots(spark, rows), order_lines=lines(spark, []))
    left = write_tables(spark, str(tmp_path / "left"), order_lines=lines(spark, []),
                        order_snapshots=retention.prune_order_extracts(spark, whole, day(4)))
    for n in (4, 5):
        assert_same_rows(rows_of(jobs.load_orders(spark, left, day(n))), rows_of(jobs.load_orders(spark, whole, day(n))))


def test_stock_goes_to_the_oldest_orders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stock, "BLOCK_BITS", 1)
    rows = [order(k, 1, order_date=day(2)) for k in (5, 1, 2, 3)] + [order(4, 1, order_date=day(1)),
                                                                     order(6, 1, shipped=day(3))]
    undated = list(order(7, 1))
    undated[5] = None
    feed = [(k, 1, 2.0, 2.5, 0.0, day(1)) for k in range(1, 9)] + [
        (1, 1, 2.0, 2.5, 0.0, day(2)), (2, 2, 1.0, 4.0, 0.0, day(1)), (3, 3, 1.0, 1.0, 0.0, day(1)),
        (5, 1, 1.0, float("nan"), 0.0, day(1)), (5, None, 1.0, 1.0, 0.0, day(1)), (5, 4, 1.0, -2.0, 0.0, day(1))]
    products = spark.createDataFrame([(1, 10), (2, 9), (3, -1), (4, None)], "product_id short, units_in_stock short")
    folder = write_tables(spark, str(tmp_path), order_snapshots=snapshots(spark, [*rows, tuple(undated)]),
                          order_lines=lines(spark, feed), products=products)
    assert sorted(rows_of(stock.allocate_stock(spark, folder))) == [
        (1, 1, 3, 3, True), (2, 1, 3, 3, True), (2, 2, 4, 4, True), (3, 1, 3, 1, False), (3, 3, 1, 0, False),
        (4, 1, 3, 3, True), (5, 1, 3, 0, False), (7, 1, 3, 0, False)]


def test_repeated_orders_find_the_latest_earlier_one(spark, tmp_path):
    placed = [(1, "ada", 1), (2, " ADA ", 8), (3, "ada", 8), (4, "ada", 16), (5, "bob", 8), (6, "ada", 17), (7, None, 8),
              (8, "ada", 20)]
    feed = [(k, 1, 1.0, 1.0, 0.0, day(1)) for k, _, _ in placed if k != 6] + [
        (k, None, 1.0, float("nan"), 0.0, day(1)) for k, _, _ in placed if k != 6] + [(3, 1, 1.0, 2.0, 0.0, day(2)),
                                                                                      (6, 1, 1.0, 1.0, 0.0, day(1))]
    folder = write_tables(spark, str(tmp_path), order_lines=lines(spark, feed), order_snapshots=snapshots(
        spark, [order(k, 1, who, order_date=day(n)) for k, who, n in placed]))
    find = lambda days: sorted(rows_of(repeats.repeated_orders(spark, folder, days)))
    assert find(7) == [(2, " ADA ", 1, 7, True), (3, "ada", 2, 0, False), (8, "ada", 4, 4, True)]
    assert find(0) == [(3, "ada", 2, 0, False)]
    assert [r[0] for r in find(8)] == [2, 3, 4, 8]
