"""Rerunning a failed line load, and loading every entity of a manifest."""

from __future__ import annotations

from daybook.plans import jobs
from daybook.sources import files
from tests.builders import day, lines, order, snapshots, write_tables


def test_retry_of_a_failed_line_load(spark, tmp_path):
    extracts = snapshots(spark, [order(1, 1), order(2, 2), order(3, 3), order(9, 4)])
    feed = lines(spark, [(1, 7, 1.0, 1.0, 0.0, day(1)), (1, 7, 1.0, 1.0, 0.0, day(2)), (1, 7, 1.0, 1.0, 0.0, day(2)),
                         (3, 8, 2.0, 2.5, 0.0, day(2)), (None, 8, 2.0, 1.0, 0.0, day(2)), (9, 8, 2.0, 1.0, 0.0, day(2)),
                         (1, 5, 1.0, 1.0, 100.0, day(2)), (3, 7, 1.0, 1.0, 0.0, day(3))])
    folder = write_tables(spark, str(tmp_path), order_snapshots=extracts, order_lines=feed)
    rows = jobs.load_order_details_retry(spark, folder, day(2), day(3)).collect()
    assert sorted([(r.order_id, r.product_id, r.quantity) for r in rows], key=str) == sorted(
        [(1, 7, 1), (1, 7, 1), (3, 8, 3), (None, 8, 1)], key=str)
    assert {r.previous_max_id for r in rows} == {2} and sorted(r.order_detail_id for r in rows) == [3, 4, 5, 6]
    assert {str(r.processed_date) for r in rows} == {"2024-12-21"}
    assert jobs.load_order_details_retry(spark, folder, day(1), day(3)).count() == 0


def test_every_entity_of_a_manifest_is_loaded(spark, tmp_path):
    things = spark.createDataFrame([("a", 'x, "y"\nz', 1.5), ("a", "other", None), (None, "", float("nan"))] * 2,
                                   "id string, name string, size double")
    files.write_csv(things, str(tmp_path / "some things.csv"))
    path = str(tmp_path / "some things.csv")
    manifest = spark.createDataFrame([("keyed", path, ["id"]), ("whole", path, ["name", "size"]), ("appended", path, [])],
                                     "entity string, path string, keys array<string>")
    schemas = dict.fromkeys(("keyed", "whole", "appended"), things.schema)
    assert {tuple(r) for r in jobs.load_entities(spark, manifest, schemas, runs=3).collect()} == {
        ("keyed", 6, 2), ("whole", 6, 3), ("appended", 6, 18)}
