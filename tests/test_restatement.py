"""Report drift and restated revenue against the reports themselves, and product pairs against a plain count."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from daybook.operators import surrogate
from daybook.plans.baskets import count_pairs
from daybook.plans.jobs import Workspace, orders_with_details
from daybook.plans.restatement import report_drift, report_rows, revenue_restatement
from tests.builders import day, lines, order, snapshots, write_tables

# Day 31 is the last of January, 60 of February; an order ships, gets another date, or comes late.
ORDERS = [order(1, 5, "A"), order(1, 40, "A", shipped=day(40)), order(2, 20, "B"), order(3, 33, "C", order_date=day(10)),
          order(2, 62, "B", order_date=day(50)), order(4, 31, "D"), order(4, 60, "D"), order(5, 70, "E")]
LINES = [(1, 7, 2.0, 3.0, 0.0, day(5)), (1, 7, 2.0, 3.0, 0.0, day(5)), (2, 8, 5.0, 1.0, 0.5, day(20)),
         (1, 7, 2.0, 3.0, 0.0, day(40)), (3, 9, 1.0, None, 0.0, day(33)), (4, 9, 1.0, 1.0, 0.0, day(31)),
         (5, 1, 1.0, 1.0, 0.0, day(70)), (77, 1, 1.0, 1.0, 0.0, day(60))]  # the last fails its date's whole load


def reports(spark, folder, days):
    return {d: Counter(map(tuple, orders_with_details(spark, folder, day(d)).collect())) for d in days}


def test_drift_and_restatement_follow_from_the_reports(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), order_snapshots=snapshots(spark, ORDERS), order_lines=lines(spark, LINES))
    closed = reports(spark, folder, (31, 60, 70))
    drift = report_drift(spark, folder, day(31), day(60)).collect()
    expected = {(*row, closed[31][row], closed[60][row]) for row in closed[31] | closed[60] if closed[31][row] != closed[60][row]}
    assert len(drift) == len(expected) and {tuple(r) for r in drift} == expected
    assert [r.order_id for r in drift] == sorted(r.order_id for r in drift)

    before, wanted = {}, set()
    for d in (31, 60, 70):
        months, revenue = Counter(), Counter()
        for row, copies in closed[d].items():
            month = row[2].replace(day=1)
            months[month] += copies
            revenue[month] += copies * (row[8] or 0)
        wanted |= {(day(d).replace(day=1), m, n, Decimal(revenue[m]), Decimal(revenue[m] - before.get(m, 0)))
                   for m, n in months.items()}
        before = {m: revenue[m] for m in months}
    found = revenue_restatement(spark, folder).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_report_rows_are_grouped_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(surrogate, "ROWS_PER_TASK", 100)
    folder = write_tables(spark, str(tmp_path), order_snapshots=snapshots(spark, [order(k, 1) for k in range(1000)]),
                          order_lines=lines(spark, [(k, 7, 2.0, 3.0, 0.0, day(1)) for k in range(1000)]))
    rows = report_rows(Workspace(spark, folder, "drift"), day(1))
    sizes = [r[0] for r in rows.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 1000 and max(sizes) < 100


def test_product_pairs_of_ordinary_and_very_large_orders(spark):
    dice = random.Random(2)
    orders = {k: {7, *dice.sample(range(60), dice.randrange(4))} for k in range(80)} | {100: set(range(150)), 101: {5}}
    rows = [(k, p) for k, products in orders.items() for p in products for _ in range(1 + p % 2)]
    expected = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    for block in (8, 200):
        found = count_pairs(spark.createDataFrame(rows, "order_id long, product_id int"), block).collect()
        assert len(found) == len(expected) and {(r[0], r[1]): r[2] for r in found} == expected
