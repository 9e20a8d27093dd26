"""The model's joins. Every one is a single-key equi-join; the "new rows" joins are anti
joins, which never repeat left rows, so their right sides are not de-duplicated."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_details(titles: DataFrame, details: DataFrame) -> DataFrame:
    """Each watched title with every catalogue snapshot whose catalogue title equals it
    exactly (case, spaces and Unicode form matter); no match keeps the title with NULLs."""
    return titles.join(details, "title", "left")


def new_movies(staged: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Rows whose movie id the dimension lacks; NULL ids always pass. Most new titles have
    none, so a second key spreads those over all tasks of the join."""
    known = dim_movie.where(F.col("id_movie").isNotNull()).select("id_movie", F.lit(0).cast("long").alias("_spread"))
    spread = F.when(F.col("id_movie").isNull(), F.xxhash64(*staged.columns)).otherwise(0)
    return staged.withColumn("_spread", spread).join(known, ["id_movie", "_spread"], "left_anti").drop("_spread")


def new_genres(staged: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Genres whose id the dimension lacks; a renamed genre is therefore ignored."""
    return staged.join(dim_genre.select("id_genre"), "id_genre", "left_anti")


def new_bridge_rows(staged: DataFrame, bridge: DataFrame) -> DataFrame:
    """Pairs whose movie has no bridge row yet: a bridged movie never gains genres."""
    return staged.join(bridge.select("id_movie"), "id_movie", "left_anti")


def resolve_movie_id(viewings: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """The fact's movie id by exact title: NULL on a miss, one row per distinct id when a
    title has several."""
    ids = dim_movie.where(F.col("title").isNotNull()).select("title", "id_movie").distinct()
    return viewings.join(ids, "title", "left")


def anti_join_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``left`` whose ``cols`` match no row of ``right``, NULL equal to NULL."""
    r = right.select([F.col(c).alias(f"__r_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in cols])
    return left.join(r, cond, "left_anti")


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Whole-row distinct over ``cols`` (NULLs compare equal); combined map-side."""
    return df.select(*cols).distinct()


def union_batches(frames: Iterable[DataFrame], like: DataFrame | None = None) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns become NULL.

    With ``like``, the result has the columns of that table, in its order, and no frames at all
    give an empty table. Frames are joined up in pairs, so thousands of them make a shallow plan."""
    parts = list(frames)
    if like is not None:
        parts = [like.where(F.lit(False)), *parts]
    if not parts:
        raise ValueError("without frames, `like` has to name the columns")
    while len(parts) > 1:
        pairs = zip_longest(parts[::2], parts[1::2])
        parts = [a if b is None else a.unionByName(b, allowMissingColumns=True) for a, b in pairs]
    return parts[0] if like is None else parts[0].select(*like.columns)


def project_with_audit(df: DataFrame, mapping: dict[str, str], run_ts) -> DataFrame:
    """Select and rename columns (``{source: target}``) and stamp the run time."""
    cols = [F.col(src).alias(dst) for src, dst in mapping.items()]
    return df.select(*cols, F.lit(run_ts).cast("timestamp").alias("insert_timestamp"))
