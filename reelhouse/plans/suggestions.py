"""What to watch next, from stored catalogue responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.catalogue import pick_last_voted
from reelhouse.functions.text import normal_title
from reelhouse.operators.catalogue import latest_genre_names, usable_lookups
from reelhouse.plans.reports import genre_views_per_week


def found_movies(title_lookups: DataFrame) -> DataFrame:
    """Every movie that a search response names: ``id_movie, title, vote_average, vote_count, genre_ids`` of
    its latest listing, and ``picked``, whether it is the loader's pick of some response."""
    listed = (usable_lookups(title_lookups)
              .select("fetched_at", "lookup_id", pick_last_voted("results")["id"].alias("pick"), F.posexplode("results").alias("pos", "movie"))
              .where("movie.id is not null"))
    latest = F.max_by(F.struct("movie.title", "movie.vote_average", "movie.vote_count", "movie.genre_ids"),
                      F.struct("fetched_at", "lookup_id", "pos"))
    picked = F.max(F.col("movie.id").eqNullSafe(F.col("pick")))
    return (listed.groupBy(F.col("movie.id").alias("id_movie")).agg(latest.alias("latest"), picked.alias("picked"))
            .select("id_movie", "latest.*", "picked"))


def suggest_unwatched_movies(watch_log: DataFrame, title_lookups: DataFrame, known_movies: DataFrame, known_links: DataFrame,
                             genre_lists: DataFrame) -> DataFrame:
    """Movies from search responses that were never watched, those in the most watched genres first.

    A movie counts as watched if the movie dimension has its id, if it was picked for a watched title, or if
    its title equals a watched one but for case and outer white space. The score is the mean number of
    viewings of the movie's genres; a genre never watched counts 0, and a movie without a named genre
    is left out. Ties go to the greater vote count (NULL last), then the smaller id.

    The export is reduced to its distinct titles before it meets the movies."""
    watched = watch_log.where(F.col("title").isNotNull()).select("title").distinct().select(normal_title("title").alias("watched"))
    movies = found_movies(title_lookups).where(~F.col("picked"))
    unwatched = (movies.join(known_movies, "id_movie", "left_anti")
                 .join(watched, normal_title("title") == F.col("watched"), "left_anti"))
    views = genre_views_per_week(watch_log, known_movies, known_links, genre_lists).groupBy("genre").agg(F.sum("n_views").alias("n_views"))
    genres = (unwatched.select("id_movie", F.explode("genre_ids").alias("id_genre")).join(latest_genre_names(genre_lists), "id_genre")
              .select("id_movie", "genre").distinct())
    scores = (genres.join(views, "genre", "left").groupBy("id_movie")
              .agg((F.sum(F.coalesce("n_views", F.lit(0))) / F.count(F.lit(1))).alias("score")))
    return (unwatched.join(scores, "id_movie").select("id_movie", "title", "vote_average", "vote_count", "score")
            .orderBy(F.desc("score"), F.desc_nulls_last("vote_count"), "id_movie"))
