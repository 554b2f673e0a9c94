"""Snapshots typed date by date, read back as one table. The small rows are made up for the tests."""

from __future__ import annotations

from daybook.plans import sql_text
from daybook.plans.feed_history import read_feed_history, read_typed_by_date, write_typed_by_date
from daybook.sources.snapshots import snapshot_folders
from tests.builders import day, lines
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


def test_job_matches_sql(spark, duck):
    expected = duck("sf0.01").execute(sql_text("feed_history")).fetchall()
    assert_same_rows(rows_of(read_feed_history(spark, data_dir("sf0.01"))), expected)


def test_each_date_has_its_own_types(spark, tmp_path):
    root, nan = str(tmp_path), float("nan")
    rows = [(1, 1, 2.0, 3.0, 0.0, day(1)), (1, 1, 2.0, 3.0, 0.0, day(1)), ((1 << 53) + 1, 2, 2.5, 3.0, 0.0, day(2)),
            (None, 2, 1.0, nan, 0.0, day(3)), (5, None, 1e19, 2.0, None, day(4))]
    write_typed_by_date(lines(spark, rows), root, "lines")
    kinds = {date: [kind for _, kind in spark.read.parquet(*folders).dtypes]
             for date, folders in snapshot_folders(spark, root, "lines").items()}
    whole, other = "bigint", "double"
    assert kinds == {str(day(1)): [whole] * 5, str(day(2)): [whole, whole, other, whole, whole],
                     str(day(3)): [other, whole, whole, other, whole], str(day(4)): [whole, other, other, whole, other]}
    expected = [tuple(None if isinstance(v, float) and v != v else v for v in r) for r in rows]
    found = read_typed_by_date(spark, root, "lines")
    assert_same_rows(rows_of(found), expected)
    assert found.schema == lines(spark, []).schema
    assert read_typed_by_date(spark, root, "nothing").count() == 0
