"""Jobs over the star model: loads, the serving view and the dashboard questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.dates import week_start
from reelhouse.jobs.settings import RUN_TS
from reelhouse.operators.catalogue import genre_rows
from reelhouse.operators.filters import mark_literal
from reelhouse.operators.sketches import quantiles
from reelhouse.plans import dimensions, loads, model, reports
from reelhouse.session import new_work_folder
from reelhouse.sources.tables import Inputs, conform, empty_frame
from reelhouse.sources.warehouse import Warehouse
from reelhouse.sources import snapshots


def star_model(spark: SparkSession, folder: str, run_ts=RUN_TS) -> model.StarModel:
    """The model after one transform run over the folder's tables, as a lazy plan: the
    movie dimension and bridge start from the stored state, the genre dimension and the
    facts start empty, and the transform watermark selects the new raw rows."""
    inp = Inputs(spark, folder)

    def empty(name):
        return empty_frame(spark, schemas.WAREHOUSE[name])

    return model.transform_model(
        raw_movie=inp.watch_log(), raw_details=inp.detail_rows(),
        genre_rows=genre_rows(inp.genre_lists()),
        dim_movie=inp.known_movies(), dim_genre=empty("dim_genre"), bridge=inp.known_links(),
        fact=empty("fct_streaming"), mark=mark_literal(inp.flow_marks(), loads.TRANSFORM),
        run_ts=run_ts)


def serving_view(spark: SparkSession, folder: str) -> DataFrame:
    m = star_model(spark, folder)
    return model.serving_view(m.fact, m.dim_movie, m.bridge, m.dim_genre)


def _genre_views(spark, folder) -> DataFrame:
    m = star_model(spark, folder)
    return reports.genre_viewings(m.fact, m.bridge, m.dim_genre)


def most_watched_genres(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_watched_genres(_genre_views(spark, folder))


def views_per_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.views_per_week(star_model(spark, folder).fact)


def most_engaged_genres(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_engaged_genres(_genre_views(spark, folder))


def approx_vote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of the vote average of serving-view rows per genre."""
    view = serving_view(spark, folder).where(F.col("genre").isNotNull() & F.col("vote_average").isNotNull())
    q = quantiles(view, ["genre"], "vote_average", [0.5, 0.9])
    return q.select("genre", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def publish_serving_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the serving view split by viewing week and read the folder back."""
    out = new_work_folder(spark, "serving_snapshot")
    view = serving_view(spark, folder).withColumn("week_start", week_start("streaming_date"))
    snapshots.publish_by_week(view, out)
    return snapshots.read_by_week(spark, out)


def _warehouse(spark, folder, purpose) -> Warehouse:
    return loads.warehouse_over_inputs(spark, new_work_folder(spark, purpose), Inputs(spark, folder))


def load_dim_movie(spark: SparkSession, folder: str) -> DataFrame:
    rows = loads.load_dim_movie(_warehouse(spark, folder, "load_dim_movie"), RUN_TS)
    return conform(rows, schemas.MOVIE_COLS)


def load_dim_genre(spark: SparkSession, folder: str) -> DataFrame:
    rows = loads.load_dim_genre(_warehouse(spark, folder, "load_dim_genre"), RUN_TS)
    return conform(rows, schemas.GENRE_COLS)


def load_bridge(spark: SparkSession, folder: str) -> DataFrame:
    rows = loads.load_bridge(_warehouse(spark, folder, "load_bridge"), RUN_TS)
    return conform(rows, schemas.BRIDGE_COLS)


def load_fact(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "load_fact")
    loads.load_dim_movie(wh, RUN_TS)
    return conform(loads.load_fact(wh, RUN_TS), schemas.FACT_COLS)


def run_transform(spark: SparkSession, folder: str) -> DataFrame:
    return loads.run_transform(_warehouse(spark, folder, "run_transform"), RUN_TS)


def replay_batches(spark: SparkSession, folder: str) -> DataFrame:
    facts = loads.replay_batches(_warehouse(spark, folder, "replay_batches"))
    return facts.select("title", "streaming_date", "id_movie")


def rebuild_facts_from_scratch(spark: SparkSession, folder: str) -> DataFrame:
    source = _warehouse(spark, folder, "rebuild_source")
    rebuilt = loads.rebuild_from_scratch(source, new_work_folder(spark, "rebuild"), RUN_TS)
    return conform(rebuilt.read("fct_streaming"), schemas.FACT_COLS)


def votes_at_viewing(spark: SparkSession, folder: str) -> DataFrame:
    """Every viewing of the whole export with its movie's votes as they stood on that day."""
    inp = Inputs(spark, folder)
    pairs = model.export_pairs(inp.watch_log(), mark=None)
    movies = model.stage_dim_movie(pairs, inp.detail_rows(), empty_frame(spark, schemas.WAREHOUSE["dim_movie"]))
    return dimensions.votes_at_viewing(model.stage_fact(pairs, movies, None), dimensions.movie_snapshots(inp.known_movies(), inp.detail_rows()))
