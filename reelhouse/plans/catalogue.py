"""Reports over stored catalogue search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.catalogue import pick_last_voted, pick_most_voted
from reelhouse.operators.catalogue import latest_usable_response, usable_lookups


def _picks(title_lookups: DataFrame, pick) -> DataFrame:
    return usable_lookups(title_lookups).select(
        "lookup_id", "query_title", F.size("results").cast("int").alias("n_candidates"),
        pick("results")["id"].alias("picked_id"))


def pick_last_voted_ids(title_lookups: DataFrame) -> DataFrame:
    """Per usable response: candidate count and the id the loader keeps (last with a vote)."""
    return _picks(title_lookups, pick_last_voted)


def pick_most_voted_ids(title_lookups: DataFrame) -> DataFrame:
    """Per usable response: candidate count and the documented best id (most votes)."""
    return _picks(title_lookups, pick_most_voted)


def pick_disagreements(title_lookups: DataFrame) -> DataFrame:
    """Usable responses whose last-voted and most-voted picks differ."""
    both = usable_lookups(title_lookups).select(
        "lookup_id", "query_title",
        pick_last_voted("results")["id"].alias("last_voted_id"),
        pick_most_voted("results")["id"].alias("most_voted_id"))
    return both.where(~F.col("last_voted_id").eqNullSafe(F.col("most_voted_id")))


def explode_candidate_genres(title_lookups: DataFrame) -> DataFrame:
    """One row per (usable response, candidate position, genre id of the candidate)."""
    cands = usable_lookups(title_lookups).select("lookup_id", F.posexplode("results").alias("pos", "c"))
    return cands.select("lookup_id", F.col("pos").cast("int").alias("pos"),
                        F.col("c.id").alias("id"), F.col("c.title").alias("title"),
                        F.explode("c.genre_ids").alias("genre_id"))


def unmatched_titles(dim_movie: DataFrame) -> DataFrame:
    """The titles whose dimension rows all lack a movie id."""
    return (dim_movie.where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.max(F.col("id_movie").isNotNull()).alias("has_id"))
            .where(~F.col("has_id")).select("title"))


def resolvable_null_movies(known_movies: DataFrame, title_lookups: DataFrame) -> DataFrame:
    """Titles whose dimension rows all lack an id but whose latest stored response has a
    pick: the title, the response, the picked id and its number of genres."""
    best = latest_usable_response(title_lookups, unmatched_titles(known_movies))
    picked = best.select("title", "lookup_id", pick_last_voted("results").alias("pick"))
    return (picked.where(F.col("pick").isNotNull())
            .select("title", "lookup_id", F.col("pick.id").alias("picked_id"),
                    F.size("pick.genre_ids").cast("int").alias("n_genres")))


# Statuses worth retrying: rate limiting and server errors; NULL (no answer) as well.
RETRYABLE = (429, 500, 502, 503, 504)


def lookup_retry_queue(known_movies: DataFrame, title_lookups: DataFrame, backoff_hours: int = 24) -> DataFrame:
    """Titles stuck in the movie dimension without an id whose latest search call failed
    with a retryable status (or got no answer): the title, the failed call's status and
    time, the number of calls so far and when a retry is due (``backoff_hours`` later)."""
    stuck = unmatched_titles(known_movies).withColumnRenamed("title", "query_title")
    calls = title_lookups.join(stuck, "query_title", "left_semi")
    latest = calls.groupBy("query_title").agg(
        F.max_by(F.struct("status_code", "fetched_at", "lookup_id"), F.struct("fetched_at", "lookup_id")).alias("last"),
        F.count(F.lit(1)).alias("n_calls"))
    status = F.col("last.status_code")
    retry = status.isNull() | status.isin(*RETRYABLE)
    return (latest.where(retry)
            .select(F.col("query_title").alias("title"), status.alias("status_code"),
                    F.col("last.fetched_at").alias("failed_at"), "n_calls",
                    (F.col("last.fetched_at") + F.make_interval(hours=F.lit(backoff_hours))).alias("retry_after")))
