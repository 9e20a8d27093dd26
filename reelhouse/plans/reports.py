"""Reports over the viewing export and the star model.

A *viewing* is a distinct (title, day). Every report first reduces export rows to
viewings (or to per-title counts of them) with a map-side-combining aggregate, and only
then joins to dimension data, so the heaviest title crosses a shuffle as at most one row
per day rather than as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import month_start, week_start
from reelhouse.functions.text import episode_season, episode_show, title_tokens
from reelhouse.operators.catalogue import latest_genre_names
from reelhouse.operators.viewings import distinct_viewings, title_day_counts

# ---------------------------------------------------------------------------------------
# The three dashboard questions, over the star model.


def genre_viewings(fact: DataFrame, bridge: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Distinct (genre, title, streaming_date) pairs of the serving view with a genre.

    Equal to projecting the serving view on those columns: the movie dimension only
    repeats view rows (the bridge joins on the fact's own id), so it is not joined here.
    """
    names = dim_genre.where(F.col("name").isNotNull()).select("id_genre", F.col("name").alias("genre"))
    links = (bridge.where(F.col("id_movie").isNotNull() & F.col("id_genre").isNotNull())
             .select("id_movie", "id_genre").join(names, "id_genre").select("id_movie", "genre"))
    return (fact.where(F.col("id_movie").isNotNull()).select("title", "streaming_date", "id_movie")
            .join(links, "id_movie").select("genre", "title", "streaming_date").distinct())


def most_watched_genres(genre_views: DataFrame) -> DataFrame:
    """Distinct viewings per genre name, most first, then by name."""
    return (genre_views.groupBy("genre").agg(F.count(F.lit(1)).alias("n_views"))
            .orderBy(F.desc("n_views"), F.asc("genre")))


def views_per_week(fact: DataFrame) -> DataFrame:
    """Per Monday-based week: distinct viewings, those with catalogue details, active days."""
    viewings = (fact.groupBy("title", "streaming_date")
                .agg(F.max(F.col("id_movie").isNotNull()).alias("matched")))
    return (viewings.groupBy(week_start("streaming_date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_views"),
                 F.count_if("matched").alias("n_movie_views"),
                 F.count_distinct("streaming_date").alias("n_days")))


def most_engaged_genres(genre_views: DataFrame) -> DataFrame:
    """Genres ranked by distinct viewing days, then distinct titles; ties share a rank.

    The ranking window runs over one row per genre (the catalogue's genre list)."""
    per_genre = genre_views.groupBy("genre").agg(
        F.count_distinct("streaming_date").alias("n_days"),
        F.count_distinct("title").alias("n_titles"))
    order = Window.orderBy(F.desc("n_days"), F.desc("n_titles"))
    return per_genre.withColumn("rank", F.rank().over(order).cast("int"))


# ---------------------------------------------------------------------------------------
# Viewing patterns, over the export alone.


def daily_view_counts(watch_log: DataFrame) -> DataFrame:
    """Per day: distinct titles watched (n_views) and export rows (n_rows)."""
    return (title_day_counts(watch_log).groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_views"), F.sum("n_rows").alias("n_rows")))


def views_by_weekday(watch_log: DataFrame) -> DataFrame:
    """Per weekday (1 = Monday .. 7 = Sunday): distinct viewings, distinct days, mean."""
    per_day = distinct_viewings(watch_log).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    weekday = ((F.dayofweek("day") + 5) % 7 + 1).cast("int")
    return (per_day.groupBy(weekday.alias("weekday"))
            .agg(F.sum("n").alias("n_views"), F.count(F.lit(1)).alias("n_days"))
            .withColumn("avg_views_per_day", F.col("n_views") / F.col("n_days")))


def title_viewing_summary(watch_log: DataFrame) -> DataFrame:
    """Per title: first and last viewing day, days watched and export rows."""
    return (title_day_counts(watch_log).groupBy("title")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("n_days"), F.sum("n_rows").alias("n_rows")))


def viewing_streaks(watch_log: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days with a viewing.

    Gaps-and-islands over the distinct viewing days: a day minus its rank is constant
    within a run. The ordered window sees one row per calendar day, a set bounded by the
    date range, not by the data volume.
    """
    per_day = distinct_viewings(watch_log).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    island = F.date_sub("day", F.row_number().over(Window.orderBy("day")).cast("int"))
    return (per_day.withColumn("island", island).groupBy("island")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"),
                 F.sum("n").alias("n_views"))
            .select("start_day", "end_day",
                    (F.date_diff("end_day", "start_day") + 1).cast("int").alias("n_days"),
                    "n_views"))


def series_views_by_show(watch_log: DataFrame) -> DataFrame:
    """Per series (titles 'Show: Season N: ...'): viewings, seasons, episodes, days."""
    episodes = (distinct_viewings(watch_log)
                .select("title", "day", episode_show("title").alias("show"),
                        episode_season("title").alias("season"))
                .where(F.col("show").isNotNull()))
    return episodes.groupBy("show").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.count_distinct("season").alias("n_seasons"),
        F.count_distinct("title").alias("n_episodes"),
        F.count_distinct("day").alias("n_days"))


def binge_sessions(watch_log: DataFrame) -> DataFrame:
    """Runs of consecutive days on which episodes of one show were watched: per run the
    show, first and last day, days, distinct episodes and distinct episode viewings.

    Gaps-and-islands per show over its distinct viewing days; each show's window holds
    at most one row per calendar day."""
    episodes = (distinct_viewings(watch_log)
                .select("title", "day", episode_show("title").alias("show"))
                .where(F.col("show").isNotNull()))
    per_day = episodes.groupBy("show", "day").agg(F.count(F.lit(1)).alias("n"))
    island = F.date_sub("day", F.row_number().over(Window.partitionBy("show").orderBy("day")).cast("int"))
    days = per_day.withColumn("island", island)
    runs = days.groupBy("show", "island").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.sum("n").alias("n_views"))
    titles = (episodes.join(days.select("show", "day", "island"), ["show", "day"])
              .groupBy("show", "island").agg(F.count_distinct("title").alias("n_episodes")))
    return (runs.join(titles, ["show", "island"])
            .select("show", "start_day", "end_day",
                    (F.date_diff("end_day", "start_day") + 1).cast("int").alias("n_days"),
                    "n_episodes", "n_views"))


def top_titles_per_month(watch_log: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the k titles with the most viewing days (ties by title).

    Spark limits each month's window to k rows before the shuffle, so a month with
    millions of titles sends only its local top k per partition."""
    per_title = (distinct_viewings(watch_log)
                 .groupBy(month_start("day").alias("month"), "title")
                 .agg(F.count(F.lit(1)).alias("n_days")))
    order = Window.partitionBy("month").orderBy(F.desc("n_days"), F.asc("title"))
    return (per_title.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k).select("month", "rank", "title", "n_days"))


def rewatch_gaps(watch_log: DataFrame) -> DataFrame:
    """Per title watched on at least two days: the number of returns and the smallest,
    largest and mean gap in days between consecutive viewing days.

    The window runs per title over its distinct viewing days, a set bounded by the
    calendar, so even the most watched title is one small window partition."""
    days = distinct_viewings(watch_log)
    prev = F.lag("day").over(Window.partitionBy("title").orderBy("day"))
    gaps = days.withColumn("gap", F.date_diff("day", prev)).where(F.col("gap").isNotNull())
    return gaps.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_returns"), F.min("gap").cast("int").alias("min_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"), F.avg("gap").alias("avg_gap_days"))


# ---------------------------------------------------------------------------------------
# Catalogue coverage, over the export and the dimension state.


def _per_title(watch_log: DataFrame, period) -> DataFrame:
    """(title, period, n): distinct viewing days of a title within each period."""
    cols = ["title"] if period is None else ["title", period]
    return distinct_viewings(watch_log).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def match_rate_per_week(watch_log: DataFrame, known_movies: DataFrame) -> DataFrame:
    """Weekly share of viewings whose title has a movie id in the dimension."""
    matched = (known_movies.where(F.col("id_movie").isNotNull() & F.col("title").isNotNull())
               .select("title").distinct().withColumn("matched", F.lit(True)))
    weekly = _per_title(watch_log, week_start("day").alias("week_start"))
    return (weekly.join(matched, "title", "left")
            .groupBy("week_start")
            .agg(F.sum("n").alias("n_views"),
                 F.coalesce(F.sum(F.when(F.col("matched"), F.col("n"))), F.lit(0)).alias("n_matched"))
            .withColumn("match_rate", F.col("n_matched") / F.col("n_views")))


def release_decade_views(watch_log: DataFrame, known_movies: DataFrame) -> DataFrame:
    """Viewings and titles by decade of release (a title may sit in several decades)."""
    decades = (known_movies.where(F.col("id_movie").isNotNull() & F.col("release_date").isNotNull()
                                  & F.col("title").isNotNull())
               .select("title", (F.floor(F.year("release_date") / 10) * 10).cast("int").alias("decade"))
               .distinct())
    return (_per_title(watch_log, None).join(decades, "title")
            .groupBy("decade").agg(F.sum("n").alias("n_views"), F.count(F.lit(1)).alias("n_titles")))


def title_genres(known_movies: DataFrame, known_links: DataFrame, genre_lists: DataFrame) -> DataFrame:
    """Distinct (title, genre): names from the latest successful genre list of the ids the
    bridge gives to any movie id the dimension gives the title. Unnamed ids are ignored."""
    ids = (known_movies.where(F.col("id_movie").isNotNull() & F.col("title").isNotNull())
           .select("title", "id_movie"))
    links = known_links.select("id_movie", "id_genre").join(latest_genre_names(genre_lists), "id_genre")
    return ids.join(links, "id_movie").select("title", "genre").distinct()


def genre_views_per_week(watch_log, known_movies, known_links, genre_lists) -> DataFrame:
    """Weekly distinct viewings per genre; a viewing counts once in each of its genres."""
    weekly = _per_title(watch_log, week_start("day").alias("week_start"))
    return (weekly.join(title_genres(known_movies, known_links, genre_lists), "title")
            .groupBy("week_start", "genre").agg(F.sum("n").alias("n_views")))


def genre_first_views(watch_log, known_movies, known_links, genre_lists) -> DataFrame:
    """Each genre's weekly viewings from the first week it was watched, with the change since the
    week before. Later weeks without the genre count zero; weeks without any viewing are absent.

    The weeks in which anything was watched are one short list, bounded by the calendar, from which
    each genre takes those since its first."""
    weekly = _per_title(watch_log, week_start("day").alias("week_start"))
    weeks = weekly.agg(F.collect_set("week_start")).scalar()
    views = (weekly.join(title_genres(known_movies, known_links, genre_lists), "title")
             .groupBy("week_start", "genre").agg(F.sum("n").alias("n_views")))
    series = (views.groupBy("genre").agg(F.min("week_start").alias("first_week"))
              .withColumn("week_start", F.explode(weeks)).where("week_start >= first_week"))
    filled = series.join(views, ["genre", "week_start"], "left").withColumn("n_views", F.coalesce("n_views", F.lit(0)))
    before = F.lag("n_views").over(Window.partitionBy("genre").orderBy("week_start"))
    return filled.select("genre", "first_week", "week_start", "n_views", (F.col("n_views") - before).alias("growth"))


def monthly_genre_share(watch_log, known_movies, known_links, genre_lists) -> DataFrame:
    """Per month and genre: viewings, and their share of the month's viewings with a genre."""
    monthly = _per_title(watch_log, month_start("day").alias("month"))
    genres = title_genres(known_movies, known_links, genre_lists)
    per_genre = (monthly.join(genres, "title").groupBy("month", "genre")
                 .agg(F.sum("n").alias("n_views")))
    with_any = (monthly.join(genres.select("title"), "title", "left_semi")
                .groupBy("month").agg(F.sum("n").alias("n_month")))
    return (per_genre.join(with_any, "month")
            .select("month", "genre", "n_views", (F.col("n_views") / F.col("n_month")).alias("share")))


def genre_pairs(watch_log, known_movies, known_links, genre_lists) -> DataFrame:
    """Distinct viewings per unordered pair of different genres of the watched movie.

    Pairs are formed per title from its sorted genre set (bounded by the size of the
    genre list) with array functions, then weighted by the title's viewing count."""
    genres = title_genres(known_movies, known_links, genre_lists)
    sets = genres.groupBy("title").agg(F.array_sort(F.collect_set("genre")).alias("gs"))
    pairs = sets.select("title", F.explode(F.flatten(F.transform(
        "gs", lambda a, i: F.transform(F.slice("gs", i + 2, F.size("gs")),
                                       lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))))))
        .alias("p"))
    return (pairs.join(_per_title(watch_log, None), "title")
            .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.sum("n").alias("n_views")))


# ---------------------------------------------------------------------------------------
# Export profile and title words.


def profile_history(watch_log: DataFrame) -> DataFrame:
    """Rows, columns and rows whose title contains 'Limited Series' (case-sensitive)."""
    return watch_log.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(2).alias("n_cols"),
                         F.count_if(F.col("title").contains("Limited Series")).alias("n_limited"))


def tokenize_titles(watch_log: DataFrame) -> DataFrame:
    """One row per space-separated token of every non-NULL title: (title, pos, word)."""
    return (watch_log.where(F.col("title").isNotNull())
            .select("title", F.posexplode(title_tokens("title")).alias("pos", "word"))
            .withColumn("pos", F.col("pos").cast("int")))


def title_word_counts(watch_log: DataFrame) -> DataFrame:
    """Occurrences of each token over all rows. Titles are counted first, so a title
    repeated a million times is tokenised once."""
    titles = (watch_log.where(F.col("title").isNotNull())
              .groupBy("title").agg(F.count(F.lit(1)).alias("n_rows")))
    return (titles.select(F.explode(title_tokens("title")).alias("word"), "n_rows")
            .groupBy("word").agg(F.sum("n_rows").alias("n")))


def top_title_words(watch_log: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words, by count then word, with their rank."""
    top = title_word_counts(watch_log).orderBy(F.desc("n"), F.asc("word")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).cast("int")
                      .alias("rank"), "word", "n")
