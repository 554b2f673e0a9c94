"""Text expressions: tidying, key rendering and ISO-8601 timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tidy(c) -> Column:
    """Remove leading and trailing white space; inner text and null are kept."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def tidy_upper(c) -> Column:
    """Trimmed and upper-cased, so case and outer white space do not matter."""
    return F.upper(tidy(c))


def key_text(*cols) -> Column:
    """A key as text: one column as is, several joined with '|'; null if any part is null."""
    parts = [_col(c).cast("string") for c in cols]
    if len(parts) == 1:
        return parts[0]
    any_null = F.greatest(*[p.isNull() for p in parts])
    return F.when(any_null, F.lit(None).cast("string")).otherwise(F.concat_ws("|", *parts))


def iso_timestamp(c, session_time_zone: str = "UTC") -> Column:
    """A timestamp as ISO-8601 UTC text with six fraction digits and a '+00:00' offset.

    ``date_format`` prints in the session time zone, so the instant is first
    shifted to UTC wall-clock time; the offset is then always '+00:00'.
    """
    ts = _col(c)
    if session_time_zone not in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        ts = F.to_utc_timestamp(ts, session_time_zone)
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
