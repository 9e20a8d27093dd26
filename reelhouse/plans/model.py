"""The star model: staging of each load as a pure plan, and the serving view.

Each ``stage_*`` function returns the rows one load appends, given the raw tables, the
current targets and the flow's watermark. They write nothing, so the warehouse loads
(``plans.loads``) and the read-only reports share them.

Load semantics: the dimensions and the bridge are insert-only; an unmatched title enters the movie dimension with a NULL id; several vote
snapshots of one movie all survive; a movie already bridged never gains genres; details
join back on the catalogue's title exactly. The fact load de-duplicates against its
target on (title, streaming_date), so reloading an export adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.catalogue import parse_genre_id
from reelhouse.functions.dates import parse_release_date, parse_view_date
from reelhouse.functions.keys import fact_key
from reelhouse.functions.text import is_loadable_title
from reelhouse.operators import joins
from reelhouse.operators.filters import since_watermark
from reelhouse.sources.tables import conform


def detail_movies(raw_details: DataFrame) -> DataFrame:
    """Distinct movie snapshots of the detail rows: (id_movie, title, release_date,
    vote_average, vote_count), title being the catalogue's."""
    return raw_details.select(
        F.col("id").alias("id_movie"), "title",
        parse_release_date("release_date").alias("release_date"),
        "vote_average", "vote_count").distinct()


def export_pairs(raw_movie: DataFrame, mark: Column | None, cutoff=None) -> DataFrame:
    """(title, date) text of the export rows a load considers: stamped at or after the mark
    (every row when ``mark`` is None), loadable title. Repeats are kept.

    The movie and fact loads both start from these rows, and each reduces them within every
    task to what it needs, titles or viewings, so that only those cross a shuffle."""
    rows = raw_movie if mark is None else since_watermark(raw_movie, mark, cutoff)
    return rows.where(is_loadable_title("title")).select("title", "date")


def stage_dim_movie(pairs: DataFrame, raw_details: DataFrame, dim_movie: DataFrame,
                    dedupe: bool = True) -> DataFrame:
    """Movie rows for newly watched titles.

    ``pairs`` are the new export pairs (``export_pairs``). Each title is matched to ALL
    detail rows (any load time) whose catalogue title equals it exactly; no match gives
    NULL details. Drops rows whose non-NULL id is already in the dimension and, with
    ``dedupe``, rows whose (title, id_movie) already is, NULL equal to NULL.
    """
    titles = pairs.select("title").distinct()
    staged = joins.new_movies(joins.attach_details(titles, detail_movies(raw_details)), dim_movie)
    if dedupe:
        staged = joins.anti_join_null_safe(staged, dim_movie, ["title", "id_movie"])
    return conform(staged, schemas.MOVIE_COLS)


def stage_dim_genre(genre_rows: DataFrame, dim_genre: DataFrame, mark: Column,
                    cutoff=None) -> DataFrame:
    """Genres whose id the dimension lacks, from raw genre rows since the mark.

    Names are kept exactly (trailing space, NULL); a renamed genre gives one row per name
    seen in the same run, and an id already present is ignored whatever its name.
    """
    staged = (since_watermark(genre_rows, mark, cutoff)
              .select(F.col("id").alias("id_genre"), "name").distinct())
    return conform(joins.new_genres(staged, dim_genre), schemas.GENRE_COLS)


def stage_bridge(raw_details: DataFrame, bridge: DataFrame, mark: Column, cutoff=None) -> DataFrame:
    """Movie-genre pairs for movies the bridge has never seen, from detail rows since the
    mark whose catalogue title is loadable. Kept whether or not the movie dimension has
    the movie."""
    staged = (since_watermark(raw_details, mark, cutoff)
              .where(is_loadable_title("title"))
              .select(F.col("id").alias("id_movie"), parse_genre_id("genre_ids").alias("id_genre"))
              .distinct())
    return conform(joins.new_bridge_rows(staged, bridge), schemas.BRIDGE_COLS)


def loadable_rows(raw_movie: DataFrame, mark: Column | None, cutoff=None) -> DataFrame:
    """Export rows the fact load considers: since the mark (all rows when ``mark`` is
    None), loadable title, with ``streaming_date`` parsed (NULL when unreadable)."""
    rows = raw_movie if mark is None else since_watermark(raw_movie, mark, cutoff)
    return (rows.where(is_loadable_title("title"))
            .withColumn("streaming_date", parse_view_date("date")))


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Rows whose date cannot be read, with their raw text and the reason."""
    reason = F.when(F.col("date").isNull(), "null_date").otherwise("bad_date")
    return (rows.where(F.col("streaming_date").isNull())
            .select("title", "date", "insert_timestamp", reason.alias("reason")))


def titles_and_unreadable(rows: DataFrame) -> DataFrame:
    """Some of the ``loadable_rows``: each one whose date cannot be read, and one for each title among
    the others, without its raw date. The movie load and the quarantine need no more than these."""
    unreadable = F.col("streaming_date").isNull()
    return (rows.withColumn("row", F.when(unreadable, F.monotonically_increasing_id()))  # keeps repeated rows apart
            .groupBy("title", "row", F.when(unreadable, F.col("date")).alias("date"))
            .agg(F.min("streaming_date").alias("streaming_date"), F.min("insert_timestamp").alias("insert_timestamp"))
            .drop("row"))


def facts_in_months_of(fact: DataFrame, viewings: DataFrame) -> DataFrame:
    """The facts of the months the new viewings (with their ``streaming_month``) fall in.

    When the fact table carries its ``streaming_month`` partition column, the semi join
    with the (few) months of the new viewings lets Spark prune the fact folders of every
    other month at run time, so a load reads a window of months, not the whole history."""
    if "streaming_month" not in fact.columns:
        return fact
    return fact.join(viewings.select("streaming_month").distinct(), "streaming_month", "left_semi")


def stage_fact(pairs: DataFrame, dim_movie: DataFrame, fact: DataFrame | None) -> DataFrame:
    """One fact per title, viewing day and movie id, minus viewings already in ``fact``.

    ``pairs`` are the new export pairs (``export_pairs``). A title with several ids
    gives several facts with one key. No fact comes twice. Known viewings go first, while
    the rows still lie by title and day, so only new ones are looked up in the dimension.
    """
    day = F.col("streaming_date")
    viewings = (pairs.groupBy("title", parse_view_date("date").alias("streaming_date")).agg(F.count("*").alias("n"))
                # Through ``n``, Spark checks day and month after grouping. It reads each row's date only
                # once, and the months come from the same grouped rows as the viewings.
                .withColumn("streaming_month", F.when(F.col("n") > 0, F.trunc(day.cast("date"), "month")))
                .where(F.when(F.col("n") > 0, day).isNotNull()))
    new = viewings.select("title", "streaming_date")
    if fact is not None:
        known = facts_in_months_of(fact, viewings).select("title", "streaming_date")
        new = new.join(known, ["title", "streaming_date"], "left_anti")
    staged = joins.resolve_movie_id(new, dim_movie).withColumn("fct_streaming_id", fact_key("title", "streaming_date"))
    return conform(staged, schemas.FACT_COLS)


def stamp(df: DataFrame, run_ts) -> DataFrame:
    return df.withColumn("insert_timestamp", F.lit(run_ts).cast("timestamp"))


@dataclass
class StarModel:
    """Tables after one transform run, and the rows that run appended."""
    dim_movie: DataFrame
    dim_genre: DataFrame
    bridge: DataFrame
    fact: DataFrame
    new_movies: DataFrame
    new_genres: DataFrame
    new_links: DataFrame
    new_facts: DataFrame
    quarantine: DataFrame


def transform_model(raw_movie: DataFrame, raw_details: DataFrame, genre_rows: DataFrame,
                    dim_movie: DataFrame, dim_genre: DataFrame, bridge: DataFrame,
                    fact: DataFrame, mark: Column, run_ts) -> StarModel:
    """The whole transform as one lazy plan: movie, genre, bridge, then fact (which sees
    this run's movie rows). Nothing is written."""
    pairs = export_pairs(raw_movie, mark)
    new_movies = stamp(stage_dim_movie(pairs, raw_details, dim_movie), run_ts)
    movies = dim_movie.unionByName(new_movies)
    new_genres = stamp(stage_dim_genre(genre_rows, dim_genre, mark), run_ts)
    new_links = stamp(stage_bridge(raw_details, bridge, mark), run_ts)
    new_facts = stamp(stage_fact(pairs, movies, fact), run_ts)
    return StarModel(
        dim_movie=movies,
        dim_genre=dim_genre.unionByName(new_genres),
        bridge=bridge.unionByName(new_links),
        fact=fact.unionByName(new_facts),
        new_movies=new_movies, new_genres=new_genres, new_links=new_links, new_facts=new_facts,
        quarantine=quarantine_rows(loadable_rows(raw_movie, mark)),
    )


def serving_view(fact: DataFrame, dim_movie: DataFrame, bridge: DataFrame,
                 dim_genre: DataFrame) -> DataFrame:
    """The dashboard's wide view: every fact, each dimension row of its movie id, each
    bridge row of that id and each genre name of the bridge's genre id; misses keep the
    row with NULLs, repeated matches multiply rows. ``flag_movie_detail`` is true
    exactly when the fact has no movie id.

    Plan: the movie and bridge rows are combined per id on the dimension side (a full
    outer join of two dimension-sized tables), so the fact side is shuffled once. Facts
    without an id skip the join: NULL keys would all hash to one reducer.
    """
    movies = dim_movie.where(F.col("id_movie").isNotNull()).select(
        "id_movie", "release_date", "vote_average", "vote_count")
    names = dim_genre.select("id_genre", F.col("name").alias("genre"))
    links = (bridge.where(F.col("id_movie").isNotNull()).select("id_movie", "id_genre")
             .join(names, "id_genre", "left").select("id_movie", "genre"))
    per_movie = movies.join(links, "id_movie", "full_outer")
    with_id = fact.where(F.col("id_movie").isNotNull())
    matched = with_id.join(per_movie, "id_movie", "left")
    missing = fact.where(F.col("id_movie").isNull()).select(
        "fct_streaming_id", "streaming_date", "title",
        F.lit(None).cast("timestamp_ntz").alias("release_date"),
        F.lit(None).cast("double").alias("vote_average"),
        F.lit(None).cast("long").alias("vote_count"),
        F.lit(None).cast("string").alias("genre"))
    matched = matched.select("fct_streaming_id", "streaming_date", "title", "release_date",
                             "vote_average", "vote_count", "genre",
                             F.lit(False).alias("flag_movie_detail"))
    return matched.unionByName(missing.withColumn("flag_movie_detail", F.lit(True)))
