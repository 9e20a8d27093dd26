"""Genre guesses for watched titles that found no catalogue details.

A multinomial naive Bayes model over lower-cased title words, trained on the watched
titles whose genres are known (a title with several genres is one example of each).
Scoring uses the identity

    score(t, g) = log P(g) - L(t) * log(N_g + V) + sum over words w of t known in g of log(1 + n_wg)

where n_wg counts word w in genre g's titles, N_g all words of g, V the vocabulary size
and L(t) the number of words of t. Only (word, genre) pairs seen in training are joined,
so no title is paired with every genre; the per-genre constants travel as one small
array (one entry per genre of the genre list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import is_loadable_title
from reelhouse.plans.reports import title_genres


def title_words(titles: DataFrame) -> DataFrame:
    """(title, word): lower-cased words of each title, split at runs of non-letters/digits."""
    words = F.filter(F.split(F.lower("title"), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    return titles.select("title", F.explode(words).alias("word"))


def train(labelled: DataFrame) -> tuple[DataFrame, F.Column]:
    """Word-genre counts and the per-genre constants of the model.

    ``labelled`` holds distinct (title, genre). Returns (word, genre, log_count) and a
    scalar column holding array<struct<genre, base, per_word>>."""
    words = title_words(labelled.select("title").distinct())
    examples = labelled.join(words, "title")
    word_genre = examples.groupBy("word", "genre").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = words.select("word").distinct().agg(F.count(F.lit(1))).scalar()
    n_titles = labelled.agg(F.count(F.lit(1))).scalar()
    per_genre = (labelled.groupBy("genre").agg(F.count(F.lit(1)).alias("n_titles"))
                 .join(word_genre.groupBy("genre").agg(F.sum("n").alias("n_words")), "genre", "left"))
    constants = per_genre.select(F.struct(
        "genre",
        (F.log(F.col("n_titles")) - F.log(n_titles)).alias("base"),
        (-F.log(F.coalesce("n_words", F.lit(0)) + vocabulary)).alias("per_word")).alias("c"))
    model = constants.agg(F.array_sort(F.collect_list("c")).alias("m")).scalar()
    return word_genre.select("word", "genre", F.log1p("n").alias("log_count")), model


def predict(titles: DataFrame, word_genre: DataFrame, model: F.Column) -> DataFrame:
    """(title, genre, score, n_words, n_known_words): the best genre of each title, equal
    scores going to the greater genre name. A title without any known word gets the best prior/length
    score."""
    words = title_words(titles)
    lengths = words.groupBy("title").agg(F.count(F.lit(1)).alias("n_words"))
    evidence = (words.join(word_genre, "word")
                .groupBy("title", "genre").agg(F.sum("log_count").alias("s"))
                .groupBy("title").agg(F.map_from_entries(F.collect_list(F.struct("genre", "s"))).alias("ev"),
                                      F.count(F.lit(1)).alias("n_known_words")))
    scored = (titles.select("title").distinct()
              .join(lengths, "title", "left").join(evidence, "title", "left")
              .withColumn("n_words", F.coalesce("n_words", F.lit(0)))
              .withColumn("m", model))
    best = F.array_max(F.transform("m", lambda c: F.struct(
        (c["base"] + F.col("n_words") * c["per_word"]
         + F.coalesce(F.element_at(F.col("ev"), c["genre"]), F.lit(0.0))).alias("score"),
        c["genre"].alias("genre"))))
    return scored.select("title", best["genre"].alias("genre"), best["score"].alias("score"),
                         "n_words", F.coalesce("n_known_words", F.lit(0)).alias("n_known_words"))


def guess_genre_for_unmatched(watch_log: DataFrame, known_movies: DataFrame, known_links: DataFrame,
                              genre_lists: DataFrame) -> DataFrame:
    """Predicted genre of every watched title (loadable, exact text) that has no movie id
    in the dimension, trained on the watched titles whose genres are known."""
    labelled = title_genres(known_movies, known_links, genre_lists)
    watched = watch_log.where(is_loadable_title("title")).select("title").distinct()
    matched = known_movies.where(F.col("id_movie").isNotNull()).select("title").distinct()
    unmatched = watched.join(matched, "title", "left_anti")
    training = labelled.join(watched, "title", "left_semi")
    word_genre, model = train(training)
    return predict(unmatched, word_genre, model)
