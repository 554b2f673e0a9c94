"""Intermediate tables in the shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the files of finished shuffles now.

    It does so when the driver's JVM collects the plan's garbage. A driver with little to
    do rarely does, while the disks fill up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to ``path`` and read them from there, so that lost executors cost no earlier step.

    Shuffles are freed on both sides of the write. Spark's scheduler holds the last ones until
    it gets another job, and opening the written files is one; so these are freed after that.
    """
    free_shuffles(rows.sparkSession)
    rows.write.parquet(path)
    found = rows.sparkSession.read.parquet(path)
    free_shuffles(rows.sparkSession)
    return found
