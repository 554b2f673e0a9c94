"""Stored tables: which files a change writes, and what readers see of it."""

from __future__ import annotations

from pyspark.sql import functions as F

from daybook.plans.specs import FEED_SCHEMA, ORDERS_SCHEMA
from daybook.plans.warehouse import Warehouse, load_order_details, load_orders
from daybook.operators.dedup import latest_version
from daybook.sources.files import csv_head, open_together
from daybook.sources.tables import LayeredTable, LoadTable
from tests.builders import SNAPSHOT_SCHEMA, day, lines, order, snapshots


def test_a_day_of_orders_leaves_other_key_ranges_in_place(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), range_bits=3)
    load_orders(warehouse, snapshots(spark, [order(k, 1) for k in range(-3, 40)]), day(1))
    before = warehouse.orders.current.read()
    assert sorted(map(int, before)) == [-1, 0, 1, 2, 3, 4]
    load_orders(warehouse, snapshots(spark, [order(k, 2, "C2") for k in (17, 41, 100)]), day(2))
    after = warehouse.orders.current.read()
    assert {k for k in after if before.get(k) != after[k]} == {"2", "5", "12"}
    rows = {r.order_id: r.customer_id for r in warehouse.orders.read().collect()}
    assert rows == {k: "C1" for k in range(-3, 40)} | {17: "C2", 41: "C2", 100: "C2"}
    assert warehouse.orders.read(1).count() == 0 and warehouse.orders.read(2).count() == 43


def test_many_small_changes_rewrite_few_rows(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), SNAPSHOT_SCHEMA, latest_version)
    assert table.read().count() == 0
    for n in range(1, 11):  # every change touches keys all over the table, and one comes twice
        for _ in range(1 + (n == 3)):
            table.add(snapshots(spark, [order(k, n, f"C{n}") for k in (0, n, 5_000_000 * n)]))
    table.add(snapshots(spark, [order(0, 1, "old")]))
    rows = {r.order_id: r.customer_id for r in table.read().collect()}
    assert rows == {0: "C10"} | {k * n: f"C{n}" for n in range(1, 11) for k in (1, 5_000_000)}
    # Twelve changes: eight layers became one, once.
    assert len(list(tmp_path.glob("layer-*"))) == 13 and len(table.current.read()) == 5


def test_files_of_all_folders_keep_the_order_of_the_rows(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, rows = spark.conf.get(name), spark.range(0, 1000, 1, 1).selectExpr("id", "id % 7 AS part")
    with open_together(spark, 7):
        assert int(spark.conf.get(name)) > 7  # at 7 Spark would sort
        rows.write.partitionBy("part").csv(str(tmp_path / "out"))
    assert spark.conf.get(name) == before
    files = [f.read_text().split() for f in tmp_path.glob("out/part=*/*.csv")]
    assert sorted(files) == sorted([str(k) for k in range(n, 1000, 7)] for n in range(7))


def test_a_load_written_again_replaces_only_itself(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), ORDERS_SCHEMA)
    rows = spark.createDataFrame([(k, f"C{k}", None, None) for k in range(4)], ORDERS_SCHEMA)
    table.ensure()
    assert table.read(with_load=True).count() == 0
    table.write_load(rows, "2024-01-01.1")
    table.write_load(rows, "2024-01-02.1")
    table.write_load(rows.where("order_id = 3"), "2024-01-01.1")
    assert table.read(with_load=True).groupBy("load_id").agg(F.count("*")).orderBy("load_id").collect() == [
        ("2024-01-01.1", 1), ("2024-01-02.1", 4)]
    table.write_loads(rows.limit(0).withColumn("load_id", F.lit("")), ["2024-01-02.1"])
    assert table.read().count() == 1 and table.loads() == ["2024-01-01.1", "2024-01-02.1"]


def test_the_head_of_csv_files_opens_no_later_file(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    header = ",".join(FEED_SCHEMA.names)
    (folder / "b.csv").write_text(header + "\n3,1,1.5,1,0\n4,1,1.5,1,0\n")
    (folder / "a.csv").write_text(header + "\n2,1,1.5,1,0\n1,,NaN,1,0\n")
    (folder / "c.csv").write_text(header + "\nnot,a,number,in,sight\n")  # fails whoever parses it
    assert [r.order_id for r in csv_head(spark, str(folder), 3, FEED_SCHEMA).collect()] == [2, 1, 3]
    assert [r.order_id for r in csv_head(spark, str(folder / "a.csv"), 9, FEED_SCHEMA).collect()] == [2, 1]
    assert csv_head(spark, str(folder), 0, FEED_SCHEMA).count() == 0
