"""Jobs of the ingest side: pending titles, catalogue enrichment, genre lists, current
dimensions, watermarks and the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.jobs.settings import RUN_TS, WATERMARK_CUTOFF
from reelhouse.operators import catalogue as cat
from reelhouse.operators.filters import current_mark
from reelhouse.plans import catalogue as reports
from reelhouse.plans import dimensions, ingest
from reelhouse.session import new_work_folder
from reelhouse.sources import landing
from reelhouse.sources.catalogue import StoredResponses
from reelhouse.sources.tables import Inputs, conform
from reelhouse.sources.warehouse import Warehouse, load_tag, merge_into
from reelhouse.plans.loads import warehouse_over_inputs


def _pending(inp: Inputs) -> DataFrame:
    return ingest.pending_titles(inp.watch_log(), inp.known_movies(), inp.flow_marks())


def pending_titles(spark: SparkSession, folder: str) -> DataFrame:
    return _pending(Inputs(spark, folder))


def enrich_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Store the stored catalogue's answers for the pending titles, then turn them into raw
    detail rows appended to the warehouse; returns the appended rows."""
    inp = Inputs(spark, folder)
    wh = Warehouse(spark, new_work_folder(spark, "enrich_titles"))
    load = load_tag("enrich", RUN_TS)
    titles = ingest.new_titles(inp.watch_log(), inp.known_movies(), inp.flow_marks())
    answers = StoredResponses(inp.title_lookups()).search(titles)
    wh.append("raw_search_responses", answers.withColumn("insert_timestamp", F.lit(RUN_TS)), load)
    details = cat.enrich_titles(titles, wh.load_rows("raw_search_responses", load), RUN_TS)
    wh.append("raw_movie_details", details, load)
    return wh.load_rows("raw_movie_details", load)


def failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    titles = ingest.new_titles(inp.watch_log(), inp.known_movies(), inp.flow_marks())
    return cat.failed_lookups(titles, inp.title_lookups())


def load_genre_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Append the genres of every successful genre-list call to the raw genre table and
    list failed calls; returns the appended genre rows."""
    calls = Inputs(spark, folder).genre_lists()
    wh = Warehouse(spark, new_work_folder(spark, "load_genre_lists"))
    load = load_tag("genres", RUN_TS)
    wh.append("failed_genre_calls", cat.failed_genre_calls(calls).withColumn("insert_timestamp", F.lit(RUN_TS)), load)
    wh.append("raw_genre_details", cat.genre_rows(calls), load)
    return wh.load_rows("raw_genre_details", load)


def pick_last_voted(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pick_last_voted_ids(Inputs(spark, folder).title_lookups())


def pick_most_voted(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pick_most_voted_ids(Inputs(spark, folder).title_lookups())


def pick_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pick_disagreements(Inputs(spark, folder).title_lookups())


def explode_candidate_genres(spark: SparkSession, folder: str) -> DataFrame:
    return reports.explode_candidate_genres(Inputs(spark, folder).title_lookups())


def resolvable_null_movies(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reports.resolvable_null_movies(inp.known_movies(), inp.title_lookups())


def lookup_retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reports.lookup_retry_queue(inp.known_movies(), inp.title_lookups())


def merge_genre_names(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the genre-name dimension (empty at first) from every genre-list call."""
    calls = Inputs(spark, folder).genre_lists()
    return merge_into(spark, new_work_folder(spark, "genre_names"), "genre_names",
                      lambda current: dimensions.merge_genre_names(current, calls))


def upsert_dim_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite a one-row-per-movie dimension, starting from the stored movie rows and
    merging in every catalogue detail row."""
    inp = Inputs(spark, folder)
    merged = merge_into(spark, new_work_folder(spark, "movie_current"), "movie_current", lambda current:
                        dimensions.upsert_dim_movie(inp.known_movies() if current is None else current, inp.detail_rows()))
    return conform(merged, schemas.MOVIE_COLS)


def advance_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Record the transform cutoff, then report every flow's current mark."""
    wh = Warehouse(spark, new_work_folder(spark, "watermarks"),
                   base={"cfg_flow_manager": Inputs(spark, folder).path("flow_marks")})
    wh.advance_watermark("transform", WATERMARK_CUTOFF, RUN_TS)
    return wh.marks().groupBy("flow_name").agg(F.max("last_value").alias("last_value"))


def land_and_rescan(spark: SparkSession, folder: str) -> DataFrame:
    """Land the export as a time-stamped CSV snapshot and read every landed file back."""
    root = new_work_folder(spark, "landing")
    landing.land_snapshot(Inputs(spark, folder).watch_log().select("title", "date"), root, "history", RUN_TS)
    return landing.scan_landing(spark, f"{root}/history")


def run_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One ingest run: the export holds the rows stamped since the ingest watermark, the
    catalogue answers from the stored search calls, and the genre answer is the latest
    genre-list call."""
    inp = Inputs(spark, folder)
    root = new_work_folder(spark, "run_ingest")
    wh = warehouse_over_inputs(spark, f"{root}/warehouse", inp)
    export = (inp.watch_log().where(F.col("insert_timestamp") >= current_mark(inp.flow_marks(), ingest.INGEST))
              .select("title", "date"))
    calls = inp.genre_lists()
    last_call = calls.join(calls.agg(F.max("fetched_at").alias("fetched_at")), "fetched_at", "left_semi")
    return ingest.run_ingest(wh, export, StoredResponses(inp.title_lookups()), last_call, RUN_TS,
                             f"{root}/files", f"{root}/checkpoints")
