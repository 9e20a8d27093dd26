"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fact_key(title, streaming_date) -> Column:
    """Stable signed 64-bit key of a viewing: the first 64 bits of the MD5 of the title
    followed by the day written 'yyyy-MM-dd HH:mm:ss'. NULL when either part is NULL.

    The same pair gives the same key in any run, order, partitioning or session time zone. Loads
    de-duplicate on the natural key (title, streaming_date), never on this hash.
    """
    title = F.col(title) if isinstance(title, str) else title
    day = F.col(streaming_date) if isinstance(streaming_date, str) else streaming_date
    text = F.concat(title, day.cast("timestamp_ntz").cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("long")
