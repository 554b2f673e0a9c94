"""A priority queue for the data of one task that may outgrow its memory."""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace
from tempfile import TemporaryFile

PAGE = 1000  # entries read back at a time


class SpillingQueue:
    """Tuples in ascending order, of which at most about ``limit`` stay in memory.

    When there are more, the later half goes to a sorted run on the disk where Spark
    keeps its own spilled data; the file disappears with the queue. A task that is lost
    starts anew elsewhere and needs nothing of it.
    """

    def __init__(self, limit: int = 200_000):
        self.limit, self.near, self.runs = max(2, limit), [], []

    def push(self, entry: tuple) -> None:
        heappush(self.near, entry)
        if len(self.near) > self.limit:
            self.near.sort()
            half = len(self.near) // 2
            run = self.written(self.near[half:])
            del self.near[half:]
            heappush(self.runs, (next(run), len(self.runs), run))

    @staticmethod
    def written(entries: list[tuple]) -> Iterator[tuple]:
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        with TemporaryFile(dir=folder) as file:
            pages = range(0, len(entries), PAGE)
            for start in pages:
                pickle.dump(entries[start:start + PAGE], file)
            file.seek(0)
            del entries
            yield from (entry for _ in pages for entry in pickle.load(file))

    def first(self) -> tuple | None:
        """The lowest entry, which stays; None if there is none."""
        if self.runs and (not self.near or self.runs[0][0] < self.near[0]):
            return self.runs[0][0]
        return self.near[0] if self.near else None

    def pop(self) -> tuple:
        if self.runs and (not self.near or self.runs[0][0] < self.near[0]):
            entry, number, run = self.runs[0]
            following = next(run, None)
            if following is None:
                heappop(self.runs)
            else:
                heapreplace(self.runs, (following, number, run))
            return entry
        return heappop(self.near)
