"""Upkeep of the raw viewing history, which grows by the whole export at every load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import parse_view_date
from reelhouse.functions.text import is_limited_series, is_loadable_title
from reelhouse.plans.loads import INGEST, TRANSFORM
from reelhouse.plans.quality import quarantine_bad_rows
from reelhouse.sources.warehouse import Warehouse


def withdraw_load(wh: Warehouse, loaded_at: datetime) -> DataFrame:
    """Take back the export loaded at ``loaded_at``: its raw rows, and the facts of viewings that no
    other load holds. Returns the facts that remain.

    The facts change first: a run that broke off still finds the load's rows. Withdrawing a load
    that does not exist changes nothing."""
    raw = wh.read("raw_movie")
    of_load = F.coalesce(F.col("insert_timestamp") == F.lit(loaded_at), F.lit(False))
    if not raw.where(of_load).isEmpty():
        others = raw.where(~of_load)
        # A viewing leaves each task once, however often it was exported.
        unsupported = (raw.where(is_loadable_title("title"))
                       .select("title", parse_view_date("date").alias("streaming_date"), of_load.alias("of_load"))
                       .where(F.col("streaming_date").isNotNull())
                       .groupBy("title", "streaming_date").agg(F.min("of_load").alias("unsupported")).where("unsupported"))
        wh.rewrite("fct_streaming", wh.read("fct_streaming").join(unsupported, ["title", "streaming_date"], "left_anti"))
        wh.rewrite("raw_movie", others)
    return wh.read("fct_streaming")


def compact_raw_history(wh: Warehouse) -> DataFrame:
    """Keep one row, with its first load time, of each (title, date) text that both flows have
    processed; returns the history afterwards.

    Rows stamped at or after the lesser of the two watermarks all stay, since the next loads read
    them. So does everything when a flow has no watermark."""
    raw = wh.read("raw_movie")
    marks = (wh.marks().where(F.col("flow_name").isin(INGEST, TRANSFORM) & F.col("last_value").isNotNull())
             .groupBy("flow_name").agg(F.max("last_value").alias("mark"))
             .agg(F.count("*").alias("n"), F.unix_micros(F.min("mark")).alias("micros")).first())
    if marks.n == 2:
        processed = F.col("insert_timestamp") < F.timestamp_micros(F.lit(marks.micros))
        kept = raw.where(processed).groupBy("title", "date").agg(F.min("insert_timestamp").alias("insert_timestamp"))
        wh.rewrite("raw_movie", kept.unionByName(raw.where(~F.coalesce(processed, F.lit(False)))))
    return wh.read("raw_movie")


def reconcile_loads(raw: DataFrame) -> DataFrame:
    """What became of each load's rows: limited series, rejected, new viewings or repeated ones.

    A viewing is new in the first load that holds it. Both counts combine within each task, and
    only one row per load meets in the join."""
    limited = F.coalesce(is_limited_series("title"), F.lit(False))
    rows = raw.groupBy("insert_timestamp").agg(F.count("*").alias("n_rows"), F.count_if(limited).alias("n_limited"))
    rejected = quarantine_bad_rows(raw).groupBy("insert_timestamp").agg(F.count("*").alias("n_rejected"))
    first = (raw.where(is_loadable_title("title"))
             .select("title", parse_view_date("date").alias("day"), "insert_timestamp").where(F.col("day").isNotNull())
             .groupBy("title", "day").agg(F.min("insert_timestamp").alias("insert_timestamp"))
             .groupBy("insert_timestamp").agg(F.count("*").alias("n_new")))
    joined = rows.join(rejected, "insert_timestamp", "left").join(first, "insert_timestamp", "left").fillna(0)
    return joined.withColumn("n_repeated", F.expr("n_rows - n_limited - n_rejected - n_new"))
