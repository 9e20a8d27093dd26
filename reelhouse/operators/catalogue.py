"""Catalogue responses: parse, choose the response per title, pick the candidate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.catalogue import (is_usable_search, parse_genre_list,
                                           parse_search_results, pick_last_voted)


def parsed_lookups(lookups: DataFrame) -> DataFrame:
    """Search calls with their parsed results array and a ``usable`` flag."""
    return (lookups
            .withColumn("results", parse_search_results("body"))
            .withColumn("usable", is_usable_search("status_code", "results")))


def usable_lookups(lookups: DataFrame) -> DataFrame:
    """Calls with status 200 whose body parses to a non-NULL results array."""
    return parsed_lookups(lookups).where("usable").drop("usable")


def split_failed_lookups(lookups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable, failed) calls: a non-200 or missing status, or a body that does not parse
    to a results array, sends the call to ``failed``; the rest carry ``results``."""
    parsed = parsed_lookups(lookups)
    return (parsed.where("usable").drop("usable"),
            parsed.where(~F.col("usable")).drop("usable", "results"))


def latest_usable_response(lookups: DataFrame, titles: DataFrame | None = None) -> DataFrame:
    """Per searched title, the usable response with the latest ``fetched_at`` (ties to the
    greater ``lookup_id``): (title, lookup_id, fetched_at, results).

    ``titles`` (one ``title`` column) restricts the calls first, so only bodies that can
    matter are parsed. ``max_by`` aggregates map-side, keeping one response per title per
    partition before the shuffle.
    """
    calls = lookups
    if titles is not None:
        calls = calls.join(titles.withColumnRenamed("title", "query_title"), "query_title", "left_semi")
    best = (usable_lookups(calls)
            .groupBy(F.col("query_title").alias("title"))
            .agg(F.max_by(F.struct("lookup_id", "fetched_at", "results"),
                          F.struct("fetched_at", "lookup_id")).alias("r")))
    return best.select("title", "r.lookup_id", "r.fetched_at", "r.results")


def latest_picks(titles: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per title with a usable response, the last candidate with any vote of the latest one, NULL if
    it has none: (title, pick)."""
    best = latest_usable_response(lookups, titles.select("title").distinct())
    return best.select("title", pick_last_voted("results").alias("pick"))


def explode_genres(picked: DataFrame, run_ts) -> DataFrame:
    """Raw detail rows of picked candidates: one row per genre id of the pick, the id
    written as decimal text. A pick with no genres gives no rows."""
    fields = [n for n, _ in schemas.CANDIDATE_FIELDS]
    exploded = picked.select("pick", F.explode(F.col("pick.genre_ids")).alias("genre_id"))
    cols = [F.col("genre_id").cast("string").alias(n) if n == "genre_ids" else F.col(f"pick.{n}").alias(n)
            for n in fields]
    return exploded.select(*cols, F.lit(run_ts).cast("timestamp").alias("insert_timestamp"))


def enrich_titles(titles: DataFrame, lookups: DataFrame, run_ts, picks: DataFrame | None = None) -> DataFrame:
    """Raw movie-detail rows for distinct ``titles`` from stored search responses.

    Per title: the latest usable response, its last candidate with any vote, one row per
    genre id of that candidate. Each title is used once however often it was watched.
    ``picks`` are the titles' ``latest_picks`` when the caller has them already.
    """
    picks = latest_picks(titles, lookups) if picks is None else picks
    return explode_genres(picks.where(F.col("pick").isNotNull()), run_ts)


def failed_lookups(titles: DataFrame, lookups: DataFrame, picks: DataFrame | None = None) -> DataFrame:
    """Titles that get no detail row, with the reason and the number of calls made.

    reason: 'not_searched' (no call), 'error' (no usable response), 'no_match' (no
    candidate with a vote) or 'no_genres' (the pick lists no genre). ``picks`` are the titles'
    ``latest_picks`` when the caller has them already.
    """
    titles = titles.select("title").distinct()
    calls = (lookups.join(titles.withColumnRenamed("title", "query_title"), "query_title", "left_semi")
             .groupBy(F.col("query_title").alias("title")).agg(F.count(F.lit(1)).alias("n_calls")))
    picks = latest_picks(titles, lookups) if picks is None else picks
    best = picks.select("title", F.lit(True).alias("has_response"), F.col("pick").isNotNull().alias("has_pick"),
                        F.size("pick.genre_ids").alias("n_genres"))
    joined = titles.join(calls, "title", "left").join(best, "title", "left")
    reason = (F.when(F.col("n_calls").isNull(), "not_searched")
              .when(F.col("has_response").isNull(), "error")
              .when(~F.col("has_pick"), "no_match")
              .when(F.coalesce(F.col("n_genres") <= 0, F.lit(True)), "no_genres"))
    return (joined.select("title", reason.alias("reason"),
                          F.coalesce("n_calls", F.lit(0)).cast("long").alias("n_calls"))
            .where(F.col("reason").isNotNull()))


def genre_list_calls(genre_lists: DataFrame) -> DataFrame:
    """Genre-list calls with their parsed ``genres`` array and an ``ok`` flag."""
    genres = parse_genre_list("body")
    return (genre_lists.withColumn("genres", genres)
            .withColumn("ok", F.coalesce((F.col("status_code") == 200) & F.col("genres").isNotNull(),
                                         F.lit(False))))


def genre_rows(genre_lists: DataFrame) -> DataFrame:
    """Raw genre rows: one per element of every successful call, as given (NULL names and
    trailing spaces kept, repeated elements kept), stamped with the call's ``fetched_at``."""
    ok = genre_list_calls(genre_lists).where("ok")
    return (ok.select("fetched_at", F.explode("genres").alias("g"))
            .select(F.col("g.id").alias("id"), F.col("g.name").alias("name"),
                    F.col("fetched_at").alias("insert_timestamp")))


def failed_genre_calls(genre_lists: DataFrame) -> DataFrame:
    """Genre-list calls that load nothing: a status other than 200, or an unparseable body."""
    return genre_list_calls(genre_lists).where(~F.col("ok")).select("fetch_id", "status_code", "fetched_at")


def latest_genre_names(genre_lists: DataFrame) -> DataFrame:
    """(id_genre, genre) named by the status-200 call with the greatest ``fetched_at``
    (ties to the greater ``fetch_id``). NULL names are dropped; a name listed twice
    appears twice, so callers de-duplicate their final result."""
    calls = genre_list_calls(genre_lists).where(F.col("status_code") == 200)
    latest = calls.agg(F.max_by("genres", F.struct("fetched_at", "fetch_id")).alias("genres"))
    return (latest.select(F.explode("genres").alias("g"))
            .select(F.col("g.id").alias("id_genre"), F.col("g.name").alias("genre"))
            .where(F.col("id_genre").isNotNull() & F.col("genre").isNotNull()))
