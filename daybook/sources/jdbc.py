"""JDBC reads and writes for source and target databases.

Reads are partitioned on a numeric column so that executors read ranges in
parallel; writes are batched per partition by Spark's JDBC writer. Spark's
writer has no upsert, so an upsert stages the rows in a table and leaves the
``MERGE`` to the database (``merge_sql``), sent by the caller through the
database's own client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """All columns of a database table, read in parallel ranges when a partition column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()


def read_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """The result of a query run by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict | None = None, batch_size: int = 10000) -> None:
    """Insert the rows into a database table, in batches per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def merge_sql(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """A standard SQL ``MERGE`` that upserts a staging table into the target on ``keys``."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    others = [c for c in columns if c not in keys]
    update = (" WHEN MATCHED THEN UPDATE SET " + ", ".join(f"{c} = s.{c}" for c in others)) if others else ""
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on}{update} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")
