"""Joins to dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows and bytes are sent whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 200_000_000


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Join a dimension; broadcast it when its counted size is within ``max_rows`` and ``max_bytes``.

    Past a limit the join is left to the planner (sort-merge, with adaptive
    skew handling), so a dimension that grows with the data never has to fit
    in one task's memory. Texts and binaries count with their length, other values with 8 bytes.
    """
    texts = [F.coalesce(F.octet_length(f"`{name}`"), F.lit(0)) for name, kind in dim.dtypes if kind in ("string", "binary")]
    width = sum(texts, F.lit(8 * len(dim.columns)))
    size = dim.agg(F.count("*").alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    small = size["rows"] <= max_rows and size["bytes"] <= max_bytes
    return fact.join(F.broadcast(dim) if small else dim, on, how)
