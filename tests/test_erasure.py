"""Erasing a customer: what is blanked, what stays, and which files are written. All people are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from daybook.plans.erasure import PERSONAL, erase_customer, erase_from_extracts
from daybook.sources.snapshots import snapshot_folders, write_part
from tests.builders import SNAPSHOT_SCHEMA, day, order, snapshots, write_tables

ROWS = [order(1, 1, " ada "), order(1, 2, None), order(2, 2, "BOB"), order(2, 2, "BOB"), order(3, 3, "BOB"),
        order(1, 4, "BOB"), order(4, 4, None)]


def test_only_dates_with_the_customer_are_rewritten(spark, tmp_path):
    root = str(tmp_path)
    write_part(snapshots(spark, ROWS), root, "order_snapshots", "extract")
    before = snapshot_folders(spark, root, "order_snapshots")
    assert erase_from_extracts(spark, root, SNAPSHOT_SCHEMA, "Ada") == [day(1), day(2), day(4)]
    after = snapshot_folders(spark, root, "order_snapshots")
    assert [d for d in after if after[d] == before[d]] == [str(day(3))]
    assert erase_from_extracts(spark, root, SNAPSHOT_SCHEMA, "ADA") == []
    assert erase_from_extracts(spark, root, SNAPSHOT_SCHEMA, "nobody") == []
    assert snapshot_folders(spark, root, "order_snapshots") == after


def test_rows_after_the_erasure(spark, tmp_path):
    customers = spark.createDataFrame([("ADA", "Ada"), ("BOB", "Bob")], "customer_id string, company_name string")
    folder = write_tables(spark, str(tmp_path), order_snapshots=snapshots(spark, ROWS), customers=customers)
    out = erase_customer(spark, folder, "ada")
    expected = [tuple(None if c in PERSONAL and r[0] == 1 else v for c, v in zip(SNAPSHOT_SCHEMA.names, r)) for r in ROWS]
    assert out.columns == SNAPSHOT_SCHEMA.names
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, expected))
    assert out.where(F.col("order_id") == 2).count() == 2
