"""The source database as a catalog database.

Tables of the source schema are discovered with the catalog, as the daily
extract discovers them in the database's information schema. A folder of
Parquet tables can be registered as such a database, one external table per
name; a JDBC catalog or a metastore database works the same way.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from daybook.session import path_join, shared_dir


def register_parquet_database(spark: SparkSession, folder: str, names: list[str],
                              database: str | None = None) -> str:
    """Register ``<folder>/<name>.parquet`` for each name as tables of one catalog database."""
    database = database or "source_" + hashlib.sha1(folder.encode()).hexdigest()[:10]
    location = path_join(shared_dir(spark), "daybook", "catalog", database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet "
                  f"LOCATION '{path_join(folder, name + '.parquet')}'")
    return database


def current_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A table as it is now: the catalog would go on with the files that it listed at the first read."""
    spark.catalog.refreshTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Lower-case names of the tables and views of one database, sorted."""
    return sorted(t.name.lower() for t in spark.catalog.listTables(database) if not t.isTemporary)
