"""Warehouse loads: each stages its rows, overwrites its staging table, then appends the
distinct staged rows to the target with the run's audit stamp.

Loads are safe to repeat. A load excludes its own earlier attempt (same load id) from
the target it anti-joins against and then replaces that attempt, so a retry after a
crash leaves the same rows as one clean run. The watermark moves last, and the anti
joins make a re-run after it a no-op.

A single load takes every row at or after the watermark. ``run_transform`` also sets an upper
``cutoff``, since it moves the watermark there: rows that arrive during the run wait for the next.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.keys import fact_key
from reelhouse.operators.catalogue import genre_rows
from reelhouse.operators.filters import mark_literal, since_watermark
from reelhouse.plans import model
from reelhouse.session import written_once
from reelhouse.sources.warehouse import Warehouse, folder_names, just_after, load_tag

TRANSFORM = "transform"
INGEST = "ingest"
ROWS_PER_FILE = 500_000  # of a batch split off from the history


def _mark(wh: Warehouse, flow: str, run_ts: datetime | None = None):
    """The flow's current watermark as a literal. With ``run_ts``, first checks that the
    run is not already behind the watermark: repeating a finished run would replace its
    loads with nothing."""
    if run_ts is not None:
        check_run_time(wh, flow, run_ts)
    return mark_literal(wh.marks(), flow)


def is_finished(wh: Warehouse, flow: str, run_ts: datetime) -> bool:
    """Whether the flow's watermark is past a run time. Compared in Spark, as instants,
    whatever the session time zone."""
    past = F.max("last_value") > F.lit(run_ts).cast("timestamp")
    return wh.marks().where(F.col("flow_name") == flow).agg(F.coalesce(past, F.lit(False))).first()[0]


def check_run_time(wh: Warehouse, flow: str, run_ts: datetime) -> None:
    """Reject a run time earlier than the flow's watermark (that run already finished)."""
    if is_finished(wh, flow, run_ts):
        raise RuntimeError(f"{flow} is loaded past run time {run_ts}")


def promote_staging(wh: Warehouse, staging: str, target: str, staged: DataFrame, run_ts: datetime,
             load: str) -> DataFrame:
    """Overwrite the staging table, then append its distinct rows to the target."""
    wh.overwrite(staging, model.stamp(staged, run_ts))
    cols = [f.name for f in wh.schema(target).fields if f.name != "insert_timestamp"]
    wh.append(target, model.stamp(wh.read(staging).select(*cols).distinct(), run_ts), load)
    return wh.load_rows(target, load)


def load_dim_movie(wh: Warehouse, run_ts: datetime, dedupe: bool = True, mark=None,
                   cutoff: datetime | None = None, raw: DataFrame | None = None) -> DataFrame:
    """Insert newly watched titles with catalogue release date and votes (insert-only).
    ``dedupe=False`` skips the (title, id) check, so known rows such as unmatched
    titles are inserted again on every load (plain append semantics). ``raw`` stands for
    the raw history when the caller has the load's rows apart."""
    load = load_tag("dim_movie", run_ts)
    pairs = model.export_pairs(wh.read("raw_movie") if raw is None else raw, _mark(wh, TRANSFORM, run_ts) if mark is None else mark, cutoff)
    staged = model.stage_dim_movie(pairs, wh.read("raw_movie_details"),
                                   wh.read("dim_movie", exclude_load=load), dedupe=dedupe)
    return promote_staging(wh, "stg_movie", "dim_movie", staged, run_ts, load)


def load_dim_genre(wh: Warehouse, run_ts: datetime, mark=None, cutoff: datetime | None = None) -> DataFrame:
    """Insert genres whose id the genre dimension lacks."""
    load = load_tag("dim_genre", run_ts)
    staged = model.stage_dim_genre(wh.read("raw_genre_details"), wh.read("dim_genre", exclude_load=load),
                                   _mark(wh, TRANSFORM, run_ts) if mark is None else mark, cutoff)
    return promote_staging(wh, "stg_genre", "dim_genre", staged, run_ts, load)


def load_bridge(wh: Warehouse, run_ts: datetime, mark=None, cutoff: datetime | None = None) -> DataFrame:
    """Insert movie-genre pairs for movies the bridge has never seen."""
    load = load_tag("bridge", run_ts)
    staged = model.stage_bridge(wh.read("raw_movie_details"),
                                wh.read("bridge_movie_genre", exclude_load=load),
                                _mark(wh, TRANSFORM, run_ts) if mark is None else mark, cutoff)
    return promote_staging(wh, "stg_bridge_movie_genre", "bridge_movie_genre", staged, run_ts, load)


def load_fact(wh: Warehouse, run_ts: datetime, dedupe: bool = True, mark=None,
              cutoff: datetime | None = None, raw: DataFrame | None = None, unreadable: DataFrame | None = None) -> DataFrame:
    """Append one fact per title, day and movie id; unreadable dates are quarantined.
    Must follow ``load_dim_movie`` of the same run, over the same rows. ``unreadable`` are those of
    ``model.titles_and_unreadable`` when the caller has them already."""
    load = load_tag("fact", run_ts)
    mark = _mark(wh, TRANSFORM, run_ts) if mark is None else mark
    raw = wh.read("raw_movie") if raw is None else raw
    rows = model.loadable_rows(raw, mark, cutoff) if unreadable is None else unreadable
    wh.append("quarantine_streaming", model.quarantine_rows(rows), load)
    target = wh.read("fct_streaming", exclude_load=load, with_partition=True) if dedupe else None
    staged = model.stage_fact(model.export_pairs(raw, mark, cutoff), wh.read("dim_movie"), target)
    wh.overwrite("stg_streaming", model.stamp(staged.drop("fct_streaming_id"), run_ts))
    facts = (wh.read("stg_streaming").select("title", "streaming_date", "id_movie")  # staged once each
             .withColumn("fct_streaming_id", fact_key("title", "streaming_date")))
    wh.append("fct_streaming", model.stamp(facts, run_ts), load)
    return wh.load_rows("fct_streaming", load)


def run_transform(wh: Warehouse, run_ts: datetime, dedupe: bool = True) -> DataFrame:
    """Refresh the star schema from new raw rows - movie, genre, bridge, fact - then
    advance the transform watermark. Returns (table_name, n_rows) appended; repeating a
    finished run appends nothing."""
    if is_finished(wh, TRANSFORM, run_ts):
        tables = ("dim_movie", "dim_genre", "bridge_movie_genre", "fct_streaming")
        return wh.spark.createDataFrame([(t, 0) for t in tables], "table_name string, n_rows long")
    cutoff = just_after(run_ts)
    mark = _mark(wh, TRANSFORM)
    counts = [
        ("dim_movie", load_dim_movie(wh, run_ts, dedupe, mark, cutoff).count()),
        ("dim_genre", load_dim_genre(wh, run_ts, mark, cutoff).count()),
        ("bridge_movie_genre", load_bridge(wh, run_ts, mark, cutoff).count()),
        ("fct_streaming", load_fact(wh, run_ts, dedupe, mark, cutoff).count()),
    ]
    wh.advance_watermark(TRANSFORM, cutoff, run_ts)
    return wh.spark.createDataFrame(counts, "table_name string, n_rows long")


def warehouse_over_inputs(spark, root: str, inputs) -> Warehouse:
    """A warehouse whose raw zone and earlier state are the given input tables: the
    export log, catalogue detail rows, genre rows from the genre-list calls, the movie
    dimension, the bridge and the watermarks. Nothing is copied."""
    return Warehouse(spark, root, base={
        "raw_movie": inputs.path("watch_log"),
        "raw_movie_details": inputs.path("detail_rows"),
        "raw_genre_details": genre_rows(inputs.genre_lists()),
        "dim_movie": inputs.path("known_movies"),
        "bridge_movie_genre": inputs.path("known_links"),
        "cfg_flow_manager": inputs.path("flow_marks"),
    })


# Mark of a rebuild: every row, whatever its load time.
EARLIEST = datetime(1, 1, 1, tzinfo=timezone.utc)
RAW_TABLES = ("raw_movie", "raw_movie_details", "raw_genre_details")


def load_all_rows(wh: Warehouse, run_ts: datetime) -> None:
    """The loads of ``run_transform`` over every raw row. The watermark stays where it is.

    The history is read twice: for its titles and unreadable rows, and for its viewings."""
    mark = F.lit(EARLIEST)
    some = written_once(model.titles_and_unreadable(model.loadable_rows(wh.read("raw_movie"), mark)), "titles-and-unreadable")
    load_dim_movie(wh, run_ts, mark=mark, raw=some)
    load_dim_genre(wh, run_ts, mark=mark)
    load_bridge(wh, run_ts, mark=mark)
    load_fact(wh, run_ts, mark=mark, unreadable=some)


def rebuild_from_scratch(wh: Warehouse, new_root: str, run_ts: datetime) -> Warehouse:
    """Backfill: rebuild dimensions, bridge and facts from every raw row of ``wh`` into a
    new warehouse at ``new_root``, ignoring watermarks and existing targets, then set
    its transform watermark to the rebuild time; other flows keep their marks. The new
    warehouse replaces the model as a whole; its raw zone reads the old one's raw tables. The
    facts are those of a first transform on an empty model: a title whose detail rows
    come both with and without a movie id gets a fact for each id and one without."""
    fresh = Warehouse(wh.spark, new_root, base={t: wh.read(t) for t in RAW_TABLES})
    load_all_rows(fresh, run_ts)
    fresh.append("cfg_flow_manager", wh.marks().where(F.col("flow_name") != TRANSFORM), load_tag("kept-marks", run_ts))
    fresh.advance_watermark(TRANSFORM, just_after(run_ts), run_ts)
    return fresh


def replay_batches(wh: Warehouse) -> DataFrame:
    """Load the export batch by batch in load-time order: for each distinct load stamp at
    or after the transform mark, run the movie and fact loads on exactly that stamp's
    rows, then move the mark just past it. Returns the fact table afterwards.

    The rows are first split by stamp, in one pass, into a staging folder each, so that a step
    reads its own batch and not the whole history. No file of a batch is large, so all tasks share
    in reading it. The stamps are few (one per daily load), so the driver lists them, as
    microseconds, which no time zone shifts."""
    raw, batches = wh.read("raw_movie"), wh.path("stg_batches")
    # Static: no batch of an earlier replay stays.
    (since_watermark(raw, _mark(wh, TRANSFORM)).withColumn("micros", F.unix_micros("insert_timestamp"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").option("maxRecordsPerFile", ROWS_PER_FILE)
     .partitionBy("micros").parquet(batches))
    for micros in sorted(int(n.removeprefix("micros=")) for n in folder_names(wh.spark, batches) if n.startswith("micros=")):
        ts = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
        batch = wh.spark.read.schema(raw.schema).parquet(f"{batches}/micros={micros}")
        cutoff = just_after(ts)
        load_dim_movie(wh, ts, mark=F.lit(ts), cutoff=cutoff, raw=batch)
        load_fact(wh, ts, mark=F.lit(ts), cutoff=cutoff, raw=batch)
        wh.advance_watermark(TRANSFORM, cutoff, ts)
    return wh.read("fct_streaming")
