"""Row filters: the series filter, load watermarks and text search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import is_loadable_title


def exclude_limited_series(df: DataFrame, title: str = "title") -> DataFrame:
    """Drop NULL titles and titles containing 'LIMITED SERIE' in any case.

    Only limited series are excluded; 'Show: Season N: ...' episodes stay.
    """
    return df.where(is_loadable_title(title))


def current_mark(marks: DataFrame, flow: str) -> Column:
    """A flow's current watermark: the greatest non-NULL ``last_value`` of the rows named
    exactly ``flow`` (case-sensitive). A scalar subquery, evaluated once per query; NULL
    when the flow has no mark."""
    return marks.where(F.col("flow_name") == F.lit(flow)).agg(F.max("last_value")).scalar()


def mark_literal(marks: DataFrame, flow: str) -> Column:
    """A flow's current watermark read once and used as a literal timestamp (NULL when
    the flow has none). One tiny job on the control table; the literal then reaches the
    Parquet scan as a plain pushed filter, and plans that filter the same table by it
    stay identical, so Spark can reuse their shuffles. The instant travels as microseconds,
    which no time zone changes."""
    value = marks.where(F.col("flow_name") == F.lit(flow)).agg(F.unix_micros(F.max("last_value"))).first()[0]
    return F.timestamp_micros(F.lit(value).cast("long"))


def since_watermark(df: DataFrame, mark: Column, cutoff=None,
                    stamp: str = "insert_timestamp") -> DataFrame:
    """Rows stamped at or after the mark (and before ``cutoff`` when given).

    A NULL mark keeps no rows. Filters on the audit stamp reach the Parquet scan, whose
    row-group statistics skip batches loaded before the mark.
    """
    cond = F.col(stamp) >= mark
    if cutoff is not None:
        cond = cond & (F.col(stamp) < F.lit(cutoff))
    return df.where(cond)


def titles_containing(df: DataFrame, text: str) -> DataFrame:
    """Rows whose title contains ``text`` as an exact, case-sensitive substring; repeats
    are kept and NULL titles never match."""
    return df.where(F.col("title").contains(F.lit(text)))


def flag_missing_details(df: DataFrame) -> DataFrame:
    """Add ``flag_movie_detail``: true when the row has NO catalogue movie id."""
    return df.withColumn("flag_movie_detail", F.col("id_movie").isNull())
