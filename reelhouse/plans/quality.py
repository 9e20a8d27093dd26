"""Data-quality checks on the raw zone and on the warehouse state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.catalogue import is_json
from reelhouse.functions.dates import parse_view_day, utc_day
from reelhouse.functions.text import is_limited_series, normal_title
from reelhouse.operators.catalogue import genre_list_calls


def quarantine_bad_rows(watch_log: DataFrame) -> DataFrame:
    """Export rows the model cannot load, with the first failing check as the reason:
    'null_title', 'null_date' or 'bad_date'. Limited series are out of scope."""
    in_scope = watch_log.where(F.col("title").isNull() | ~is_limited_series("title"))
    reason = (F.when(F.col("title").isNull(), "null_title")
              .when(F.col("date").isNull(), "null_date")
              .when(parse_view_day("date").isNull(), "bad_date"))
    return (in_scope.select("title", "date", "insert_timestamp", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def title_variants(watch_log: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) shared by at least two distinct exact titles."""
    titles = (watch_log.where(F.col("title").isNotNull())
              .groupBy("title").agg(F.count(F.lit(1)).alias("n")))
    return (titles.groupBy(normal_title("title").alias("norm_title"))
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_rows"))
            .where(F.col("n_variants") >= 2))


def repeated_export_rows(watch_log: DataFrame) -> DataFrame:
    """(title, date) groups, NULL equal to NULL, holding more than one export row."""
    return (watch_log.groupBy("title", "date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("insert_timestamp").alias("n_batches"),
                 F.min("insert_timestamp").alias("first_loaded"),
                 F.max("insert_timestamp").alias("last_loaded"))
            .where(F.col("n_rows") > 1))


def lookup_status_summary(title_lookups: DataFrame) -> DataFrame:
    """Per UTC day and status code: calls, distinct titles and bodies that are not JSON."""
    return (title_lookups.groupBy(utc_day("fetched_at").alias("day"), "status_code")
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.count_distinct("query_title").alias("n_titles"),
                 F.count_if(~is_json("body")).alias("n_unparsed")))


def late_arrivals(watch_log: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per load batch: readable rows, rows more than a week old, rows from the future,
    the greatest lag in days and unreadable rows."""
    load_day = utc_day("insert_timestamp")
    rows = watch_log.select("insert_timestamp", load_day.alias("load_day"),
                            parse_view_day("date").alias("day"))
    lag = F.date_diff("load_day", "day")
    return (rows.groupBy("insert_timestamp")
            .agg(F.count("day").alias("n_rows"),
                 F.count_if(lag > late_after_days).alias("n_late"),
                 F.count_if(lag < 0).alias("n_future"),
                 F.max(lag).cast("int").alias("max_lag_days"),
                 F.count_if(F.col("day").isNull()).alias("n_unreadable")))


def orphan_bridge_rows(known_links: DataFrame, known_movies: DataFrame,
                       genre_lists: DataFrame) -> DataFrame:
    """Bridge rows pointing at a movie the dimension lacks ('no_movie') or at a genre no
    successful genre list names ('no_genre'); repeats kept."""
    named = (genre_list_calls(genre_lists).where("ok")
             .select(F.explode("genres.id").alias("id_genre")).where(F.col("id_genre").isNotNull())
             .distinct().withColumn("named", F.lit(True)))
    movies = (known_movies.where(F.col("id_movie").isNotNull()).select("id_movie").distinct()
              .withColumn("has_movie", F.lit(True)))
    joined = (known_links.select("id_movie", "id_genre")
              .join(movies, "id_movie", "left").join(named, "id_genre", "left"))
    reason = (F.when(F.col("has_movie").isNull(), "no_movie")
              .when(F.col("named").isNull(), "no_genre"))
    return (joined.select("id_movie", "id_genre", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def catalogue_orphans(detail_rows: DataFrame, watch_log: DataFrame) -> DataFrame:
    """Detail (id, title) pairs whose title matches no watched title exactly.

    The export is reduced to its distinct titles within each task, so a title watched very
    often reaches the join once."""
    per_pair = (detail_rows.groupBy("id", "title")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("genre_ids").alias("n_genres")))
    watched = watch_log.where(F.col("title").isNotNull()).select("title").distinct()
    return per_pair.join(watched, "title", "left_anti").select("id", "title", "n_rows", "n_genres")


def vote_snapshot_drift(detail_rows: DataFrame) -> DataFrame:
    """Movies with at least two distinct (vote_count, vote_average) snapshots."""
    return (detail_rows.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count_distinct(F.struct("vote_count", "vote_average")).alias("n_snapshots"),
                 F.min("vote_count").alias("min_votes"), F.max("vote_count").alias("max_votes"),
                 F.min("insert_timestamp").alias("first_loaded"),
                 F.max("insert_timestamp").alias("last_loaded"))
            .where(F.col("n_snapshots") >= 2))
