"""Running Python functions over texts in Spark tasks, a few hundred kilobytes of text at a time."""

from __future__ import annotations

import gc
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_CHARS = 300_000


def annotate(docs: DataFrame, setup: Callable[[], Callable[[list], dict]], fields: str | T.StructType,
             keep: Sequence[str] | None = None, text: str = "text") -> DataFrame:
    """Add columns that a Python function derives from each row's whole text.

    ``setup`` runs once in each task and returns the function; that takes a list of
    texts (null as None) and returns, for each name in ``fields``, one value per text.
    ``keep`` names the columns to keep, all by default. A kept column with the name of a
    new one gives way to it.
    """
    fields = T._parse_datatype_string(fields) if isinstance(fields, str) else fields
    new = {name.lower() for name in fields.names}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    others = [c for c in keep if c.lower() != text.lower()]  # the text travels once, beside the other columns
    kept = F.struct(*[docs[f"`{c}`"] for c in others]) if others else F.struct(F.lit(0).alias("none"))
    rows = docs.select(kept.alias("row"), docs[text].alias("text"))
    passed = ["row"] + ["text"] * (len(others) < len(keep))
    schema = T.StructType([*[rows.schema[c] for c in passed],
                           *[T.StructField(f"new_{k}", f.dataType) for k, f in enumerate(fields)]])
    types = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = setup()
        for part, texts in slices(batches):
            found = function(texts)
            arrays = [pa.array(found[f.name], f.type) for f in types]
            yield pa.RecordBatch.from_arrays([*map(part.column, passed), *arrays], schema.names)
        # The worker goes on to other tasks, perhaps of another function: free what this one remembers.
        del function
        gc.collect()

    out = rows.mapInArrow(run, schema)
    return out.select(*[out["row"][c].alias(c) if c in others else out["text"].alias(c) for c in keep],
                      *[out[f"new_{k}"].alias(name) for k, name in enumerate(fields.names)])


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Cut Arrow batches into parts of about ``chars`` characters, each with its texts as a list.

    The texts may lie in a struct, in its field ``text``, or be lists of numbers instead.
    """
    for batch in batches:
        column, start, size = batch.column(text), 0, 0
        plain = column.field("text") if pa.types.is_struct(column.type) else column
        length = pc.list_value_length if pa.types.is_list(plain.type) else pc.binary_length
        lengths = length(plain).to_pylist()
        for end, own in enumerate(lengths, 1):
            size += own or 0
            if size >= chars or end == len(lengths):
                part = batch.slice(start, end - start)
                yield part, part.column(text).to_pylist()
                start, size = end, 0


class Numbering(dict):
    """Gives each new key the next number."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


class WordMemo:
    """Rows of values for words, computed once for each distinct word and many at a time.

    ``compute`` takes a list of words and returns an array with a row for each. At
    ``limit`` words the memo starts anew, which bounds its memory.
    """

    def __init__(self, compute: Callable[[list], np.ndarray], limit: int = 600_000):
        self.compute, self.limit = compute, limit
        self.numbers, self.values = Numbering(), None

    def __call__(self, lists: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """Values of all words of the lists, in order, and where each list's words begin and end."""
        if len(self.numbers) > self.limit:
            self.numbers, self.values = Numbering(), None
        known = len(self.numbers)
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
        at = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(lists)), np.int64, bounds[-1])
        if len(self.numbers) > known or self.values is None:
            words = list(self.numbers)[known:]
            new = self.compute(words)
            self.values = new if self.values is None else np.concatenate([self.values, new])
        return self.values[at], bounds


class TokenMemo:
    """Token ids of strings, encoded once for each distinct string and many at a time.

    ``encode`` takes a list of strings and returns a list of id lists. At ``limit``
    strings the memo starts anew, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list], list], limit: int = 500_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def __call__(self, lists: list[list]) -> list[np.ndarray]:
        """For each list, the ids of its strings one after another."""
        if len(self.known) > self.limit:
            self.known = {}
        known = self.known
        new = [x for x in set(chain.from_iterable(lists)) if x not in known]
        known.update(zip(new, (array("I", ids).tobytes() for ids in self.encode(new))))
        return [np.frombuffer(b"".join(map(known.__getitem__, x)), np.uint32) for x in lists]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the rows between each two consecutive bounds; zero where there are none."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
