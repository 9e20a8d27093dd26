"""The daily ingest: land and load the export, look up new titles, load genres, then
advance the ingest watermark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import is_loadable_title
from reelhouse.operators import catalogue as cat
from reelhouse.operators.filters import current_mark, mark_literal, since_watermark
from reelhouse.sources.landing import land_snapshot
from reelhouse.plans.loads import check_run_time, is_finished, run_transform
from reelhouse.plans.model import serving_view
from reelhouse.session import new_work_folder, written_once
from reelhouse.sources.warehouse import Warehouse, just_after, load_tag, path_exists
from reelhouse.streaming.file_ingest import ingest_new_files

INGEST = "ingest"


def pending_titles(raw_movie: DataFrame, dim_movie: DataFrame, marks: DataFrame,
                   cutoff=None) -> DataFrame:
    """Export rows since the ingest watermark whose title the movie dimension lacks.

    Titles compare exactly; dimension titles with a NULL id count as known, so a failed
    lookup is not retried by this path. Repeated rows are kept.

    The new titles of a run are few compared with its rows. They are found first (a
    distinct, then an anti join) and written once to the shared checkpoint folder. Spark
    knows the size of those files, so it matches the rows against a broadcast of a small
    set, and shuffles them for a large one."""
    rows = since_watermark(raw_movie, current_mark(marks, INGEST), cutoff).where(is_loadable_title("title"))
    spark = raw_movie.sparkSession
    path = new_work_folder(spark, "new-titles")
    new_titles(raw_movie, dim_movie, marks, cutoff).write.parquet(path)
    titles = spark.read.schema("title string").parquet(path)
    return rows.join(titles, "title", "left_semi").select("title", "date")


def new_titles(raw_movie: DataFrame, dim_movie: DataFrame, marks: DataFrame, cutoff=None) -> DataFrame:
    """The distinct titles of ``pending_titles``: what a run looks up. Export rows are
    reduced to distinct titles map-side before they meet the dimension's titles."""
    rows = since_watermark(raw_movie, current_mark(marks, INGEST), cutoff).where(is_loadable_title("title"))
    known = dim_movie.where(F.col("title").isNotNull()).select("title")
    return rows.select("title").distinct().join(known, "title", "left_anti")


def not_yet_loaded(wh: Warehouse, export: DataFrame) -> DataFrame:
    """The export's lines without those that a broken-off run has loaded: rows of this
    warehouse stamped after the ingest watermark. After a finished run there are none, and
    the export is not shuffled. A line repeated n times counts n times."""
    lines = export.select("title", "date")
    own = wh.own("raw_movie")
    if own is None:
        return lines
    loaded = since_watermark(own, mark_literal(wh.marks(), INGEST)).select("title", "date")
    return lines if loaded.isEmpty() else lines.exceptAll(loaded)


def look_up_new_titles(wh: Warehouse, catalogue, run_ts: datetime, load: str) -> None:
    """Search each new title once, store the responses as written, then append the detail rows of
    the picked candidates and list the titles that got none. The titles are found once in the
    export, and the responses are parsed once."""
    titles = written_once(new_titles(wh.read("raw_movie"), wh.read("dim_movie"), wh.marks(), just_after(run_ts)), "new-titles")
    wh.append("raw_search_responses",
              catalogue.search(titles).withColumn("insert_timestamp", F.lit(run_ts)), load)
    responses = wh.load_rows("raw_search_responses", load)
    picks = written_once(cat.latest_picks(titles, responses), "latest-picks")
    wh.append("raw_movie_details", cat.enrich_titles(titles, responses, run_ts, picks), load)
    wh.append("failed_lookups", cat.failed_lookups(titles, responses, picks)
              .withColumn("insert_timestamp", F.lit(run_ts)), load)


def run_daily_refresh(wh: Warehouse, catalogue, run_ts: datetime) -> DataFrame:
    """From newly loaded export rows to the dashboard's view: look up the new titles, move the
    ingest watermark, run the transform, and return the serving view, so that today's viewings
    show the details found today.

    The watermarks say which half is done. A run that broke off is repeated with the same
    ``run_ts``: a finished half is skipped, and an unfinished one replaces its own rows."""
    if not is_finished(wh, INGEST, run_ts):
        look_up_new_titles(wh, catalogue, run_ts, load_tag("refresh", run_ts))
        wh.advance_watermark(INGEST, just_after(run_ts), run_ts)
    run_transform(wh, run_ts)
    return serving_view(*[wh.read(t) for t in ("fct_streaming", "dim_movie", "bridge_movie_genre", "dim_genre")])


def run_ingest(wh: Warehouse, export: DataFrame, catalogue, genre_answer: DataFrame,
               run_ts: datetime, landing_root: str, checkpoint_root: str) -> DataFrame:
    """One ingest run. Returns (table_name, n_rows) appended to the raw tables.

    1. The export is landed as a time-stamped CSV snapshot and loaded once into
       ``raw_movie`` by the consume-once file stream, which archives the file.
    2. Distinct pending titles are searched once each; responses are stored as written.
    3. Detail rows of the picked candidates are appended; failed lookups are stored.
    4. Genre-list answers are stored and their genres appended; a failed call fails the run.
    5. The ingest watermark moves to just after ``run_ts``, last.

    A run that broke off can be repeated at the same or a later run time. Files it landed are
    loaded first, and lines it loaded are not landed again, so each line is loaded once.
    ``checkpoint_root`` belongs to this warehouse: with another one, batches would be numbered anew.
    """
    check_run_time(wh, INGEST, run_ts)
    load = load_tag("ingest", run_ts)
    root = landing_root.rstrip("/")
    landed = f"{root}/landing/history"
    files = (landed, f"{root}/archive/history", f"{checkpoint_root.rstrip('/')}/history")
    if path_exists(wh.spark, landed):
        ingest_new_files(wh, *files, run_ts)
    land_snapshot(not_yet_loaded(wh, export), f"{root}/landing", "history", run_ts)
    ingest_new_files(wh, *files, run_ts)
    history = wh.own("raw_movie").where(F.col("insert_timestamp") == F.lit(run_ts))

    look_up_new_titles(wh, catalogue, run_ts, load)

    wh.append("raw_genre_responses", genre_answer.withColumn("insert_timestamp", F.lit(run_ts)), load)
    answers = wh.load_rows("raw_genre_responses", load)
    failed_calls = cat.failed_genre_calls(answers)
    wh.append("failed_genre_calls", failed_calls.withColumn("insert_timestamp", F.lit(run_ts)), load)
    failed = wh.load_rows("failed_genre_calls", load).limit(1).collect()
    if failed:
        raise RuntimeError(f"genre list call {failed[0]['fetch_id']} failed with status "
                           f"{failed[0]['status_code']}; the ingest watermark stays put")
    wh.append("raw_genre_details", cat.genre_rows(answers), load)

    counts = [("raw_movie", history.count()),
              ("raw_movie_details", wh.load_rows("raw_movie_details", load).count()),
              ("raw_genre_details", wh.load_rows("raw_genre_details", load).count())]
    wh.advance_watermark(INGEST, just_after(run_ts), run_ts)
    return wh.spark.createDataFrame(counts, "table_name string, n_rows long")
