"""Warehouse tables on plain Parquet.

Parquet has no MERGE, no identity columns and no transactions, and a job may
not overwrite the folder it is reading. Four layouts give safe writes:

* ``VersionedTable`` -- every change writes the whole new content to the next
  numbered folder ``v=000001``; readers take the highest folder that carries
  Spark's ``_SUCCESS`` marker, so a half-written version is never read.
* ``KeyRangeTable`` -- a keyed table cut into ranges of its key; a change writes
  only the ranges that it touches, and the files of all others stay in place.
* ``LayeredTable`` -- a keyed table for many changes in a row; each is stored as a
  layer, layers are merged now and then, and readers merge those that are left.
* ``LoadTable`` -- an append-only table with one folder per load. Writing a load
  id again replaces that load only, so a retried load never stores its rows
  twice, while a new load id appends.

The last three keep a ``FolderList`` of the folders that are current.

One writer per table is assumed, as for the daily job itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.session import path_join
from daybook.sources import fs
from daybook.sources.folders import FolderList


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def versions(self) -> list[int]:
        out = []
        for name in fs.list_subdirs(self.spark, self.path):
            if name.startswith("v=") and fs.has_success_marker(self.spark, path_join(self.path, name)):
                out.append(int(name[2:]))
        return sorted(out)

    def exists(self) -> bool:
        return bool(self.versions())

    def ensure(self) -> None:
        """Create the table empty when it has no version yet; leave an existing one alone."""
        if not self.exists():
            self.commit(self.spark.createDataFrame([], self.schema))

    def read(self, version: int | None = None) -> DataFrame:
        versions = self.versions()
        if version is None:
            if not versions:
                return self.spark.createDataFrame([], self.schema)
            version = versions[-1]
        return self.spark.read.schema(self.schema).parquet(path_join(self.path, f"v={version:06d}"))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        versions = [int(n[2:]) for n in fs.list_subdirs(self.spark, self.path) if n.startswith("v=")]
        number = (max(versions) + 1) if versions else 1
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        df.select(*cols).write.mode("errorifexists").parquet(path_join(self.path, f"v={number:06d}"))
        return number


class KeyRangeTable:
    """A table with a unique whole-number key, in ranges of ``2 ** range_bits`` keys.

    A range thus never holds more rows than that, however large the table grows, and a
    change costs as much as the ranges that its keys lie in.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, range_bits: int = 20):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.range_of = F.shiftright(F.col(key).cast("long"), range_bits)
        self.current = FolderList(spark, path)

    def versions(self) -> list[int]:
        return self.current.versions()

    def exists(self) -> bool:
        return bool(self.versions())

    def ensure(self) -> None:
        """Create the table empty when it has no version yet; leave an existing one alone."""
        if not self.exists():
            self.current.replace({}, whole=True)

    def read(self, version: int | None = None) -> DataFrame:
        return self._rows(self.current.read(version).values())

    def _rows(self, folders: Iterable[str | None]) -> DataFrame:
        folders = [f for f in folders if f]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _written(self, rows: DataFrame) -> dict[str, str]:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        target = path_join(self.path, f"write-{uuid.uuid4().hex}")
        (rows.select(*cols, self.range_of.alias("key_range")).repartition("key_range")
         .write.partitionBy("key_range").parquet(target))
        return {name.split("=")[1]: path_join(target, name) for name in fs.list_subdirs(self.spark, target)}

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the table's whole new content and return the version's number."""
        return self.current.replace(self._written(df), whole=True)

    def _ranges(self, keys: DataFrame) -> list[str]:
        return [str(r[0]) for r in keys.select(self.range_of).distinct().collect()]  # a number for each range

    def read_ranges(self, keys: DataFrame) -> DataFrame:
        """The rows of all ranges that hold one of the keys."""
        current = self.current.read()
        return self._rows(current.get(k) for k in self._ranges(keys))

    def merge(self, batch: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Replace the ranges that hold a key of ``batch`` by ``merged(their rows, batch)``.

        Returns the new version's number.
        """
        touched = self._ranges(batch)
        current = self.current.read()
        new = self._written(merged(self._rows(current.get(k) for k in touched), batch)) if touched else {}
        return self.current.replace({k: new.get(k) for k in touched})


class LayeredTable:
    """A keyed table whose changes may touch keys all over it, such as those of a stream.

    ``merged`` gives the table's rows from those of several layers, whatever their order and
    also if one comes twice (each key's latest row, say). ``LAYERS`` layers of a level become
    one of the next level, so a row is written once for each level, not for each change.
    """

    LAYERS = 8

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 merged: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merged = merged
        self.current = FolderList(spark, path)

    def read(self) -> DataFrame:
        return self._merged(self.current.read().values())

    def _merged(self, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.merged(self.spark.read.schema(self.schema).parquet(*folders))

    def add(self, rows: DataFrame) -> None:
        """Merge ``rows`` into the table."""
        layers, level = self.current.read(), 0
        folder = self._written(self.merged(rows))
        while len(full := [k for k in layers if k.split("-")[0] == str(level)]) >= self.LAYERS - 1:
            folder = self._written(self._merged([folder, *(layers.pop(k) for k in full)]))
            level += 1
        self.current.replace(layers | {f"{level}-{uuid.uuid4().hex}": folder}, whole=True)

    def _written(self, rows: DataFrame) -> str:
        folder = path_join(self.path, f"layer-{uuid.uuid4().hex}")
        rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]).write.parquet(folder)
        return folder


class LoadTable:
    """Append-only table with one folder per load id and attempt.

    Layout: ``<path>/load_id=<id>/attempt=<unique>/part-*.parquet``. A load is
    written to a new attempt folder, which is listed as the load's current one
    once the write has succeeded. Writing a load id again therefore replaces that
    load for every reader, while nothing an earlier run wrote is deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 load_column: str = "load_id"):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.load_column = load_column
        self.current = FolderList(spark, path)

    def loads(self) -> list[str]:
        return sorted(self.current.read())

    def ensure(self) -> None:
        if not self.current.versions():
            self.current.replace({})

    def read(self, with_load: bool = False) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField(self.load_column, T.StringType()),
                                                        T.StructField("attempt", T.StringType())])
        folders = [f for f in self.current.read().values() if f]
        if folders:
            df = self.spark.read.schema(full).option("basePath", self.path).parquet(*folders)
        else:
            df = self.spark.createDataFrame([], full)
        df = df.drop("attempt")
        return df if with_load else df.drop(self.load_column)

    def write_loads(self, df: DataFrame, load_ids: list[str]) -> None:
        """Write rows that carry their ``load_id`` as new attempts of exactly ``load_ids``.

        Each task writes a file for every load that it has rows of, so many rows should come
        dealt by load, as numbered lines do. A listed load without rows becomes empty.
        """
        attempt = uuid.uuid4().hex
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        out = df.select(*cols, F.col(self.load_column).cast("string"), F.lit(attempt).alias("attempt"))
        out.write.mode("append").partitionBy(self.load_column, "attempt").parquet(self.path)
        written = fs.matching_dirs(self.spark, path_join(self.path, f"{self.load_column}=*", f"attempt={attempt}"))
        folders = {f.split("/")[-2].split("=", 1)[1]: f for f in written}
        self.current.replace({load_id: folders.get(load_id) for load_id in load_ids})

    def write_load(self, df: DataFrame, load_id: str) -> None:
        self.write_loads(df.withColumn(self.load_column, F.lit(load_id)), [load_id])
