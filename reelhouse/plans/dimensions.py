"""Current-state dimensions: one row per key, merged in place (upserts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import parse_release_date, utc_day
from reelhouse.operators.catalogue import genre_list_calls, latest_genre_names


def genre_name_events(genre_lists: DataFrame) -> DataFrame:
    """Every element of every successful genre list with its call time and position."""
    ok = genre_list_calls(genre_lists).where("ok")
    return (ok.select("fetch_id", "fetched_at", F.posexplode("genres").alias("pos", "g"))
            .select(F.col("g.id").alias("id_genre"), F.col("g.name").alias("name"),
                    "fetched_at", "fetch_id", "pos"))


def merge_genre_names(current: DataFrame | None, genre_lists: DataFrame) -> DataFrame:
    """Upsert genre names keyed by id, applying calls in ``fetched_at`` order.

    The latest listing of an id wins (the last element within a call), NULL names
    included; first_seen and last_seen are the first and last call listing the id. Ids
    missing from later lists keep their last name. ``current`` holds an earlier result
    (id_genre, name, first_seen, last_seen) or None.
    """
    events = genre_name_events(genre_lists).where(F.col("id_genre").isNotNull())
    order = F.struct("fetched_at", "fetch_id", "pos")
    incoming = events.groupBy("id_genre").agg(
        F.max_by("name", order).alias("name"), F.max_by(order, order).alias("order"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    if current is None:
        return incoming.drop("order")
    old = current.select("id_genre", F.col("name").alias("old_name"),
                         F.col("first_seen").alias("old_first"), F.col("last_seen").alias("old_last"))
    merged = old.join(incoming, "id_genre", "full_outer")
    newer = F.col("last_seen").isNotNull() & (F.col("old_last").isNull() | (F.col("last_seen") >= F.col("old_last")))
    return merged.select(
        "id_genre",
        F.when(newer, F.col("name")).otherwise(F.col("old_name")).alias("name"),
        F.least("old_first", "first_seen").alias("first_seen"),
        F.greatest("old_last", "last_seen").alias("last_seen"))


def movie_snapshots(known_movies: DataFrame, detail_rows: DataFrame) -> DataFrame:
    """Movie rows with an id from the dimension and from catalogue detail rows."""
    cols = ["id_movie", "title", "release_date", "vote_average", "vote_count", "insert_timestamp"]
    dim = known_movies.where(F.col("id_movie").isNotNull()).select(*cols)
    details = detail_rows.where(F.col("id").isNotNull()).select(
        F.col("id").alias("id_movie"), "title", parse_release_date("release_date").alias("release_date"),
        "vote_average", "vote_count", "insert_timestamp")
    return dim.unionByName(details)


def latest_per_movie(snapshots: DataFrame, *keys: str) -> DataFrame:
    """One row per id (and ``keys``): greatest insert_timestamp, then greater vote_count, then greater
    vote_average (NULL lowest), then the smaller title, then the later release date, so
    the result never depends on row order. Spark keeps only the first row per id within
    each partition before the shuffle."""
    order = Window.partitionBy("id_movie", *keys).orderBy(
        F.desc_nulls_last("insert_timestamp"), F.desc_nulls_last("vote_count"),
        F.desc_nulls_last("vote_average"), F.asc_nulls_last("title"),
        F.desc_nulls_last("release_date"))
    return (snapshots.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1)
            .select("id_movie", "title", "release_date", "vote_average", "vote_count", "insert_timestamp"))


def upsert_dim_movie(current: DataFrame, detail_rows: DataFrame) -> DataFrame:
    """Merge detail rows into a one-row-per-id movie dimension: the newest snapshot wins.
    Idempotent and independent of row order."""
    return latest_per_movie(movie_snapshots(current, detail_rows))


def votes_at_viewing(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each fact with its movie's details as they stood at the end of the viewing day (UTC), or as
    first known if they came later. A fact without a movie id has none.

    A movie's snapshots become one sorted array, with one entry per load that brought the movie. A fact
    then meets its movie once, whatever the number of snapshots. Facts without an id skip the join, since
    they would all land in one task."""
    entry = F.struct("insert_timestamp", "release_date", "vote_average", "vote_count")
    histories = (latest_per_movie(snapshots, "insert_timestamp").groupBy("id_movie")
                 .agg(F.sort_array(F.collect_list(entry)).alias("history")))
    dated = F.filter("history", lambda s: s["insert_timestamp"].isNotNull())
    known = F.filter(dated, lambda s: utc_day(s["insert_timestamp"]) <= F.col("streaming_date").cast("date"))
    shown = F.coalesce(F.get(known, F.size(known) - 1), F.get(dated, F.lit(0)), F.get("history", F.lit(0)))
    viewing = ["title", "streaming_date", "id_movie"]
    with_id = facts.where(F.col("id_movie").isNotNull()).join(histories, "id_movie", "left").select(*viewing, shown.alias("shown"))
    return (with_id.unionByName(facts.where(F.col("id_movie").isNull()).select(*viewing), allowMissingColumns=True)
            .select(*viewing, "shown.release_date", "shown.vote_average", "shown.vote_count",
                    F.col("shown.insert_timestamp").alias("snapshot_time")))


def vote_profile_by_genre(known_movies: DataFrame, known_links: DataFrame,
                          genre_lists: DataFrame) -> DataFrame:
    """Per genre name: linked movies, their mean vote average and total votes, taking each
    movie's newest dimension row."""
    movies = latest_per_movie(known_movies.where(F.col("id_movie").isNotNull()))
    names = latest_genre_names(genre_lists)
    pairs = known_links.select("id_movie", "id_genre").join(names, "id_genre").select("id_movie", "genre").distinct()
    return (pairs.join(movies, "id_movie").groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.avg("vote_average").alias("avg_vote"),
                 F.sum("vote_count").alias("total_votes")))
