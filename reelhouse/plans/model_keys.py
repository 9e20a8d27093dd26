"""The model's documented keys, which Parquet tables do not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = ["table_name", "column_name", "n_rows", "n_null", "n_broken"]


def _total(value) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def primary_key(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row: how many rows of ``df`` have no value in ``column``, or one that another row has too."""
    counts = df.groupBy(column).agg(F.count("*").alias("n"))
    null = F.col(column).isNull()
    return counts.agg(_total("n").alias("n_rows"), _total(F.when(null, F.col("n"))).alias("n_null"),
                      _total(F.when(~null & (F.col("n") > 1), F.col("n"))).alias("n_broken")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "n_rows", "n_null", "n_broken")


def foreign_keys(df: DataFrame, table: str, targets: dict[str, DataFrame]) -> DataFrame:
    """One row for each column of ``targets``: how many rows of ``df`` have no value there, or one
    that the table referred to lacks. All columns are checked in one pass over ``df``, whose equal
    rows are counted first."""
    keys = df.groupBy(*targets).agg(F.count("*").alias("n"))
    for column, target in targets.items():
        known = target.where(F.col(column).isNotNull()).select(column).distinct().withColumn(f"has_{column}", F.lit(True))
        keys = keys.join(known, column, "left")
    checks = []
    for column in targets:
        null = F.col(column).isNull()
        missing = ~null & F.col(f"has_{column}").isNull()
        checks.append(F.struct(F.lit(table), F.lit(column), _total("n"), _total(F.when(null, F.col("n"))), _total(F.when(missing, F.col("n")))))
    return keys.agg(F.array(*checks).alias("checks")).select(F.inline("checks").alias(*COLUMNS))


def check_model_keys(dim_movie: DataFrame, dim_genre: DataFrame, bridge: DataFrame, facts: DataFrame) -> DataFrame:
    """The rows that break each of the model's five keys; a key that holds has zeros."""
    return (primary_key(dim_movie, "dim_movie", "id_movie")
            .union(primary_key(dim_genre, "dim_genre", "id_genre"))
            .union(primary_key(facts, "fct_streaming", "fct_streaming_id"))
            .union(foreign_keys(bridge, "bridge_movie_genre", {"id_movie": dim_movie, "id_genre": dim_genre})))
