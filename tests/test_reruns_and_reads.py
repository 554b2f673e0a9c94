"""Range reruns, task lists, changed source tables, CSV text and streams that advance unevenly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from daybook.plans import backfill, jobs
from daybook.plans.daily import DailyJob, snapshot_all_tables
from daybook.plans.specs import REPORT_SCHEMA
from daybook.sources import catalog, files
from tests.builders import day, lines, order, snapshots, write_tables
from tests.test_load_semantics import NOW, fresh

KEYS = ["order_id", "product_id", "unit_price", "quantity", "discount"]


@pytest.mark.parametrize("keys", [None, KEYS])
def test_range_rerun_leaves_the_same_lines_and_summaries(spark, tmp_path, keys):
    snaps = snapshots(spark, [order(1, 1, "A"), order(2, 2, "B")])
    feed = lines(spark, [(1, 1, 1.0, 1.0, 0.0, day(1)), (2, 2, 2.0, 1.0, 0.0, day(2)), (1, 3, 3.0, 1.0, 0.0, day(2))])
    warehouse, seen = fresh(spark, tmp_path, "rerun"), []
    for turn in range(2):
        outcome = backfill.run_range(spark, warehouse, snaps, feed, day(1), day(2), now=NOW, keys=keys,
                                     stage_root=str(tmp_path / f"stage-{turn}"))
        rows = sorted(tuple(r) for r in warehouse.lines.read().select(*KEYS).collect())
        seen.append((rows, sorted(tuple(r)[:3] for r in outcome.summaries.collect())))
    assert len(seen[0][0]) == 3
    assert seen[0][1] == [("2024-01-01", 1, 1), ("2024-01-02", 2, 3)]
    # Day 1 of the second turn sees the lines of day 2 that are already stored.
    assert seen[1] == (seen[0][0], [("2024-01-01", 2, 3), ("2024-01-02", 2, 3)])


def test_reports_of_a_date_filled_in_later_hold_all_stored_lines(spark, tmp_path):
    snaps = snapshots(spark, [order(1, 1, "A"), order(2, 2, "B")])
    feed = lines(spark, [(1, 1, 1.0, 1.0, 0.0, day(1)), (2, 2, 2.0, 1.0, 0.0, day(2))])
    warehouse = fresh(spark, tmp_path, "gap")
    for turn, date in enumerate((day(2), day(1))):
        own = F.col("execution_date") == F.lit(date)
        outcome = backfill.run_range(spark, warehouse, snaps.where(own), feed.where(own), date, date, now=NOW,
                                     stage_root=str(tmp_path / f"gap-{turn}"))
    backfill.publish_range_reports(spark, warehouse, outcome, str(tmp_path / "reports"))
    report = files.read_csv(spark, str(tmp_path / "reports/orders_with_details" / f"date={day(1)}"), REPORT_SCHEMA)
    assert report.count() == outcome.summaries.first()["total_order_details"] == 2


def test_a_second_catch_up_finds_only_dates_that_failed(spark, tmp_path):
    folder = write_tables(
        spark, f"{tmp_path}/tables", order_snapshots=snapshots(spark, [order(k, k, "A") for k in (1, 2, 4)]),
        order_lines=lines(spark, [(k, 1, 1.0, 1.0, 0.0, day(k)) for k in (1, 2, 4)]),
        task_runs=spark.createDataFrame([(day(1), "log_execution_results", "success")],
                                        "logical_date date, task_id string, state string"))
    found = [[r[0] for r in jobs.catch_up(spark, folder, root=f"{tmp_path}/work").collect()] for _ in range(2)]
    assert found == [[day(2), day(3), day(4)], [day(3)]]  # day 3 has no extract


def test_an_empty_task_list_runs_nothing(spark, tmp_path):
    job = DailyJob(spark, "no such database", None, None, str(tmp_path))
    assert job.run(day(1), tasks=[]) is None


def test_snapshots_hold_rows_added_since_the_last_one(spark, tmp_path):
    rows = spark.range(3).coalesce(1)
    rows.write.parquet(f"{tmp_path}/src/things.parquet")
    database = catalog.register_parquet_database(spark, f"{tmp_path}/src", ["things"])
    count = lambda date: snapshot_all_tables(spark, database, f"{tmp_path}/snapshots", date).first()["row_count"]
    assert count(day(1)) == 3
    rows.write.mode("append").parquet(f"{tmp_path}/src/things.parquet")
    assert count(day(2)) == 6
    assert jobs.export_jsonl(spark, database, f"{tmp_path}/export").first()["row_count"] == 6


def test_empty_text_and_null_stay_apart_in_csv(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, '""'), (4, " x, \"y\" \n"), (None, "z")]
    df = spark.createDataFrame(rows, "id int, name string")
    files.write_csv(df, f"{tmp_path}/csv")
    assert sorted(map(tuple, files.read_csv(spark, f"{tmp_path}/csv", df.schema).collect()), key=str) == sorted(rows, key=str)


def test_entity_is_loaded_from_its_manifest_path(spark, tmp_path):
    feed = lines(spark, [(1, 1, 1.0, 1.0, 0.0, day(1)), (1, 1, 1.0, 1.0, 0.0, day(2)), (None, 1, None, 2.5, 0.0, day(1))])
    files.write_csv(feed.select(*KEYS), f"{tmp_path}/the feed")
    manifest = spark.createDataFrame([("order_details", f"{tmp_path}/the feed", KEYS)],
                                     "entity string, path string, keys array<string>")
    assert sorted(map(tuple, jobs.load_entity(spark, manifest).collect()), key=str) == [
        (1, 1, 1.0, 1.0, 0.0), (None, 1, None, 2.5, 0.0)]
