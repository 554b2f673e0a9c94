"""The list of folders that hold a table's current rows.

Every change of a table writes its rows to new folders first, and then the whole list as
the next numbered file under ``_current``. Readers take the highest number, so they see a
change entirely or not at all, need no search through old folders, and can still read an
earlier version. The list has an entry for each part (a load, a range of keys, a
micro-batch of a date), never for each file or row.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from daybook.session import path_join
from daybook.sources import fs


class FolderList:
    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        self.path = path_join(table_path, "_current")

    def versions(self) -> list[int]:
        return sorted(int(n[:-5]) for n in fs.list_files(self.spark, self.path) if n.endswith(".json"))

    def read(self, version: int | None = None) -> dict[str, str | None]:
        """The folder of each part, null for a part without rows; by default of the newest version."""
        if version is None:
            version = (self.versions() or [None])[-1]
        if version is None:
            return {}
        return json.loads(fs.read_text(self.spark, path_join(self.path, f"{version:08d}.json")))

    def replace(self, parts: dict[str, str | None], whole: bool = False) -> int:
        """Set these parts' folders; the other parts stay, or go if this is the ``whole`` table."""
        versions = self.versions()
        number = (versions[-1] if versions else 0) + 1
        current = {} if whole or not versions else self.read(versions[-1])
        fs.write_text(self.spark, path_join(self.path, f"{number:08d}.json"), json.dumps({**current, **parts}))
        return number
