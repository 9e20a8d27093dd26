"""Data-quality jobs and the parsing checks of single columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.catalogue import parse_genre_id
from reelhouse.functions.dates import parse_release_date, parse_view_date
from reelhouse.functions.keys import fact_key
from reelhouse.functions.text import search_term
from reelhouse.plans import quality
from reelhouse.session import new_work_folder
from reelhouse.sources.tables import Inputs
from reelhouse.sources.warehouse import Warehouse, load_tag
from reelhouse.jobs.settings import RUN_TS


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export rows the model cannot load to the quarantine table, read back."""
    wh = Warehouse(spark, new_work_folder(spark, "quarantine"))
    load = load_tag("quarantine", RUN_TS)
    wh.append("quarantine_streaming", quality.quarantine_bad_rows(Inputs(spark, folder).watch_log()), load)
    return wh.load_rows("quarantine_streaming", load)


def title_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.title_variants(Inputs(spark, folder).watch_log())


def repeated_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_export_rows(Inputs(spark, folder).watch_log())


def lookup_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lookup_status_summary(Inputs(spark, folder).title_lookups())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(Inputs(spark, folder).watch_log())


def orphan_bridge_rows(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return quality.orphan_bridge_rows(inp.known_links(), inp.known_movies(), inp.genre_lists())


def catalogue_orphans(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return quality.catalogue_orphans(inp.detail_rows(), inp.watch_log())


def vote_snapshot_drift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vote_snapshot_drift(Inputs(spark, folder).detail_rows())


def parse_view_dates(spark: SparkSession, folder: str) -> DataFrame:
    dates = Inputs(spark, folder).watch_log().select("date").distinct()
    return dates.select("date", parse_view_date("date").alias("streaming_date"))


def parse_genre_ids(spark: SparkSession, folder: str) -> DataFrame:
    texts = Inputs(spark, folder).detail_rows().select("genre_ids").distinct()
    return texts.select("genre_ids", parse_genre_id("genre_ids").alias("id_genre"))


def parse_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    texts = Inputs(spark, folder).detail_rows().select("release_date").distinct()
    return texts.select("release_date", parse_release_date("release_date").alias("release_ts"))


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    titles = Inputs(spark, folder).watch_log().where(F.col("title").isNotNull()).select("title").distinct()
    return titles.select("title", search_term("title").alias("search_term"))


def fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key of every distinct (title, viewing day) with a readable date, series included."""
    rows = Inputs(spark, folder).watch_log().where(F.col("title").isNotNull())
    pairs = (rows.select("title", parse_view_date("date").alias("streaming_date"))
             .where(F.col("streaming_date").isNotNull()).distinct())
    return pairs.select("title", "streaming_date", fact_key("title", "streaming_date").alias("fct_streaming_id"))
