"""Corrections of rows that earlier loads left in the model.

The loads only insert, so a title that once found no movie, or the wrong one, stays so. A
correction changes the movie dimension, the bridge and the facts of such titles together. What it
is going to change is written first, as ``movie_corrections``, and then applied table by table. A
run that broke off is repeated with the same ``run_ts``: it takes up its own list and ends in the
same rows. The dimension, from which a later run finds its titles, changes last.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.catalogue import parse_genre_id, pick_last_voted, pick_most_voted
from reelhouse.functions.dates import parse_release_date
from reelhouse.functions.keys import fact_key
from reelhouse.functions.text import is_loadable_title, normal_title
from reelhouse.operators.catalogue import latest_usable_response
from reelhouse.operators.joins import new_bridge_rows, resolve_movie_id
from reelhouse.plans.catalogue import unmatched_titles
from reelhouse.plans.model import stamp
from reelhouse.session import written_once
from reelhouse.sources.tables import conform
from reelhouse.sources.warehouse import Warehouse, load_tag


def repair_unmatched_titles(wh: Warehouse, lookups: DataFrame, run_ts: datetime) -> DataFrame:
    """Give titles without a movie the one that a stored search response now offers: the last
    candidate with a vote, as a load picks it. Returns the corrections."""
    def picks() -> DataFrame:
        best = latest_usable_response(lookups, unmatched_titles(wh.read("dim_movie")))
        return best.select("title", pick_last_voted("results").alias("pick"), F.lit(0).alias("n_replaced"))
    return _correct(wh, load_tag("repair", run_ts), picks, run_ts)


def correct_movie_picks(wh: Warehouse, lookups: DataFrame, run_ts: datetime) -> DataFrame:
    """Give titles tied to another movie than the most voted candidate of their latest search
    response that one. Returns the corrections."""
    def picks() -> DataFrame:
        tied = (wh.read("dim_movie").where(F.col("title").isNotNull() & F.col("id_movie").isNotNull())
                .groupBy("title").agg(F.collect_set("id_movie").alias("ids")))
        best = latest_usable_response(lookups, tied.select("title")).select("title", pick_most_voted("results").alias("pick"))
        others = F.size(F.array_except("ids", F.array("pick.id")))
        return best.join(tied, "title").select("title", "pick", others.alias("n_replaced")).where("n_replaced > 0")
    return _correct(wh, load_tag("correct", run_ts), picks, run_ts)


def _correct(wh: Warehouse, load: str, picks, run_ts: datetime) -> DataFrame:
    if not wh.has_load("movie_corrections", load):
        wh.append("movie_corrections", _corrections(wh, picks()), load)
    corrections = wh.load_rows("movie_corrections", load)
    if not corrections.isEmpty():
        _apply(wh, corrections, load, run_ts)
    return corrections


def _corrections(wh: Warehouse, picks: DataFrame) -> DataFrame:
    """The picks with the number of bridge pairs and facts that they will change."""
    genres = F.array_distinct(F.filter("pick.genre_ids", lambda g: g.isNotNull()))
    movies = picks.where(F.col("pick.id").isNotNull()).select(
        "title", F.col("pick.id").alias("id_movie"), "n_replaced", parse_release_date("pick.release_date").alias("release_date"),
        "pick.vote_average", "pick.vote_count", F.coalesce(genres, F.array().cast("array<long>")).alias("genre_ids"))
    linked = wh.read("bridge_movie_genre").select("id_movie").distinct().withColumn("linked", F.lit(True))
    viewed = (wh.read("fct_streaming").join(movies.select("title"), "title", "left_semi")
              .groupBy("title").agg(F.count_distinct("streaming_date").alias("n_facts")))
    return (movies.join(linked, "id_movie", "left").join(viewed, "title", "left")
            .withColumn("n_links", F.when(F.col("linked"), 0).otherwise(F.size("genre_ids")))
            .withColumn("n_facts", F.coalesce("n_facts", F.lit(0))))


def _apply(wh: Warehouse, corrections: DataFrame, load: str, run_ts: datetime) -> None:
    titles = corrections.select("title")
    facts = wh.read("fct_streaming")
    corrected = (facts.drop("id_movie").join(corrections.select("title", "id_movie"), "title")
                 .groupBy("fct_streaming_id", "title", "streaming_date", "id_movie")
                 .agg(F.min("insert_timestamp").alias("insert_timestamp")))
    wh.rewrite("fct_streaming", facts.join(titles, "title", "left_anti").unionByName(corrected))

    pairs = corrections.select("id_movie", F.explode("genre_ids").alias("id_genre")).distinct()
    wh.append("bridge_movie_genre", stamp(new_bridge_rows(pairs, wh.read("bridge_movie_genre", exclude_load=load)), run_ts), load)

    movies = wh.read("dim_movie")
    others = movies.join(titles, "title", "left_anti")  # keeps rows without a title
    wh.rewrite("dim_movie", others.unionByName(stamp(conform(corrections, schemas.MOVIE_COLS), run_ts)))


def refresh_movie_genres(wh: Warehouse, run_ts: datetime) -> DataFrame:
    """Give each movie exactly the genres of its latest detail load; returns the bridge afterwards.

    Pairs of movies without readable details, and of a NULL movie id, stay, each once."""
    details = (wh.read("raw_movie_details").where(F.col("id").isNotNull() & is_loadable_title("title"))
               .select(F.col("id").alias("id_movie"), parse_genre_id("genre_ids").alias("id_genre"), "insert_timestamp")
               .where(F.col("id_genre").isNotNull())
               .groupBy("id_movie", "id_genre").agg(F.max("insert_timestamp").alias("loaded")))
    last = details.withColumn("last", F.max("loaded").over(Window.partitionBy("id_movie")))
    latest = last.where("loaded = last").select("id_movie", "id_genre")
    current = wh.read("bridge_movie_genre").groupBy("id_movie", "id_genre").agg(F.min("insert_timestamp").alias("insert_timestamp"))
    kept = current.join(latest.select("id_movie").distinct(), "id_movie", "left_anti")
    linked = latest.join(current, ["id_movie", "id_genre"], "left")
    linked = linked.withColumn("insert_timestamp", F.coalesce("insert_timestamp", F.lit(run_ts).cast("timestamp")))
    wh.rewrite("bridge_movie_genre", kept.unionByName(linked))
    return wh.read("bridge_movie_genre")


def unify_title_variants(wh: Warehouse) -> DataFrame:
    """Make titles that differ only by letter case or surrounding white space one in the facts;
    returns the facts afterwards.

    The spelling watched on the most days gives the title (ties: the smallest). Each day on which
    any spelling was watched gets one fact for each movie id that any of them has.

    Few titles have several spellings. They are found from the titles alone, and their facts are
    set apart once. Only those are counted and grouped; all others are copied."""
    facts = wh.read("fct_streaming")
    spellings = written_once(facts.select("title").distinct().groupBy(normal_title("title").alias("form"))
                             .agg(F.collect_list("title").alias("titles")).where(F.size("titles") > 1)
                             .select("form", F.explode("titles").alias("title")), "title-spellings")
    varied = written_once(facts.join(spellings, "title").select("form", "title", "streaming_date", "id_movie", "insert_timestamp"),
                          "facts-of-spellings")
    common = (varied.groupBy("form", "title").agg(F.count_distinct("streaming_date").alias("n"))
              .groupBy("form").agg(F.min(F.struct(-F.col("n"), "title")).alias("best")).select("form", F.col("best.title").alias("title")))
    varied = varied.drop("title").join(common, "form")
    days = varied.groupBy("title", "streaming_date").agg(F.min("insert_timestamp").alias("insert_timestamp"))
    unified = (resolve_movie_id(days, varied.where(F.col("id_movie").isNotNull()))
               .withColumn("fct_streaming_id", fact_key("title", "streaming_date")))
    wh.rewrite("fct_streaming", facts.join(spellings, "title", "left_anti").unionByName(unified))
    return wh.read("fct_streaming")


def other_date_forms(text: Column) -> Column:
    """The day that a date means which is day-first with slashes or dashes, or ISO, with or without
    spaces around it; NULL for anything else. No date is read month-first."""
    text = F.trim(text)
    return F.coalesce(F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "d/M/yyyy")),
                      F.when(text.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"), F.try_to_date(text, "d-M-yyyy")),
                      F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))).cast("timestamp_ntz")


def recover_quarantined_dates(wh: Warehouse, run_ts: datetime) -> DataFrame:
    """Load viewings that were set aside because their date has another common form, and take them
    out of the quarantine; returns the facts added.

    The quarantine changes last, so a run that broke off finds its rows again and replaces its facts."""
    load = load_tag("recovered", run_ts)
    rows = wh.read("quarantine_streaming").withColumn("streaming_date", other_date_forms(F.col("date")))
    can_load = is_loadable_title("title") & (F.col("reason") == "bad_date") & F.col("streaming_date").isNotNull()
    recovered = rows.where(can_load).select("title", "streaming_date").distinct()
    if recovered.isEmpty():
        return wh.load_rows("fct_streaming", load)
    known = wh.read("fct_streaming", exclude_load=load).select("title", "streaming_date")
    facts = resolve_movie_id(recovered.join(known, ["title", "streaming_date"], "left_anti"), wh.read("dim_movie"))
    wh.append("fct_streaming", stamp(facts.withColumn("fct_streaming_id", fact_key("title", "streaming_date")), run_ts), load)
    wh.rewrite("quarantine_streaming", rows.where(~F.coalesce(can_load, F.lit(False))))
    return wh.load_rows("fct_streaming", load)
