"""Viewings: the export rows the model can load, and their de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import parse_view_day
from reelhouse.functions.text import is_loadable_title


def viewing_rows(watch_log: DataFrame) -> DataFrame:
    """Export rows with a non-NULL, non-limited-series title and a readable day-first
    date, as (title, day, insert_timestamp). Repeats and re-exports are kept."""
    return (watch_log
            .where(is_loadable_title("title"))
            .select("title", parse_view_day("date").alias("day"), "insert_timestamp")
            .where(F.col("day").isNotNull()))


def distinct_viewings(watch_log: DataFrame) -> DataFrame:
    """Distinct (title, day) viewings.

    The hash aggregate combines map-side first, so a title holding a large share of all
    rows collapses to one row per day before the shuffle.
    """
    return viewing_rows(watch_log).select("title", "day").distinct()


def title_day_counts(watch_log: DataFrame) -> DataFrame:
    """(title, day, n_rows): distinct viewings with the number of export rows behind each."""
    return viewing_rows(watch_log).groupBy("title", "day").agg(F.count(F.lit(1)).alias("n_rows"))
