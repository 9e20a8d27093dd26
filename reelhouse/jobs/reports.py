"""Jobs reporting on the viewing export and the stored dimension state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.dates import week_start
from reelhouse.jobs.settings import HEAVY_SHARE, SEARCH_TEXT, TOP_TITLES, TOP_WORDS
from reelhouse.operators.filters import titles_containing as _titles_containing
from reelhouse.operators.sketches import approx_distinct, heavy_hitters
from reelhouse.operators.viewings import viewing_rows
from reelhouse.plans import dimensions, genre_guess, reports, suggestions
from reelhouse.sources.tables import Inputs


def daily_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_view_counts(Inputs(spark, folder).watch_log())


def views_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.views_by_weekday(Inputs(spark, folder).watch_log())


def title_viewing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.title_viewing_summary(Inputs(spark, folder).watch_log())


def viewing_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.viewing_streaks(Inputs(spark, folder).watch_log())


def rewatch_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rewatch_gaps(Inputs(spark, folder).watch_log())


def series_views_by_show(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_views_by_show(Inputs(spark, folder).watch_log())


def binge_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.binge_sessions(Inputs(spark, folder).watch_log())


def top_titles_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_titles_per_month(Inputs(spark, folder).watch_log(), TOP_TITLES)


def match_rate_per_week(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reports.match_rate_per_week(inp.watch_log(), inp.known_movies())


def release_decade_views(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return reports.release_decade_views(inp.watch_log(), inp.known_movies())


def _genre_inputs(spark, folder):
    inp = Inputs(spark, folder)
    return inp.watch_log(), inp.known_movies(), inp.known_links(), inp.genre_lists()


def genre_views_per_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_views_per_week(*_genre_inputs(spark, folder))


def genre_first_views(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_first_views(*_genre_inputs(spark, folder))


def monthly_genre_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_genre_share(*_genre_inputs(spark, folder))


def genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_pairs(*_genre_inputs(spark, folder))


def vote_profile_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return dimensions.vote_profile_by_genre(inp.known_movies(), inp.known_links(), inp.genre_lists())


def guess_genre_for_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    return genre_guess.guess_genre_for_unmatched(*_genre_inputs(spark, folder))


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profile_history(Inputs(spark, folder).watch_log())


def titles_containing(spark: SparkSession, folder: str) -> DataFrame:
    return _titles_containing(Inputs(spark, folder).watch_log(), SEARCH_TEXT).select("title", "date")


def tokenize_titles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tokenize_titles(Inputs(spark, folder).watch_log())


def title_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.title_word_counts(Inputs(spark, folder).watch_log())


def top_title_words(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_title_words(Inputs(spark, folder).watch_log(), TOP_WORDS)


def approx_distinct_titles_per_week(spark: SparkSession, folder: str) -> DataFrame:
    rows = viewing_rows(Inputs(spark, folder).watch_log()).withColumn("week_start", week_start("day"))
    return approx_distinct(rows, ["week_start"], "title").withColumnRenamed("est", "est_titles")


def approx_heavy_titles(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitters(Inputs(spark, folder).watch_log(), "title", HEAVY_SHARE)


def suggest_unwatched_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Unwatched movies from stored search responses, those in the most watched genres first."""
    inp = Inputs(spark, folder)
    return suggestions.suggest_unwatched_movies(inp.watch_log(), inp.title_lookups(), inp.known_movies(), inp.known_links(), inp.genre_lists())
