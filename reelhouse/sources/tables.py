"""Typed access to the input tables of one folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas

INPUT_SCHEMAS = {
    "watch_log": schemas.WATCH_LOG,
    "title_lookups": schemas.TITLE_LOOKUPS,
    "genre_lists": schemas.GENRE_LISTS,
    "detail_rows": schemas.DETAIL_ROWS,
    "known_movies": schemas.KNOWN_MOVIES,
    "known_links": schemas.KNOWN_LINKS,
    "flow_marks": schemas.FLOW_MARKS,
}


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame the optimizer knows is empty, so joins and unions with it
    simplify away (a filter on ``false`` becomes an empty local relation)."""
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(1).select(*cols).where(F.lit(False))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Inputs:
    """The input tables of a folder holding ``<name>.parquet`` datasets.

    Reads declare their schema, so Parquet scans prune to the selected columns and
    receive pushed-down filters.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The table read with its declared schema (no footer sampling), once per folder."""
        if name not in self._tables:
            schema = INPUT_SCHEMAS[name]
            self._tables[name] = self.spark.read.schema(schema).parquet(self.path(name))
        return self._tables[name]

    def watch_log(self) -> DataFrame:
        return self.table("watch_log")

    def title_lookups(self) -> DataFrame:
        return self.table("title_lookups")

    def genre_lists(self) -> DataFrame:
        return self.table("genre_lists")

    def detail_rows(self) -> DataFrame:
        return self.table("detail_rows")

    def known_movies(self) -> DataFrame:
        return self.table("known_movies")

    def known_links(self) -> DataFrame:
        return self.table("known_links")

    def flow_marks(self) -> DataFrame:
        return self.table("flow_marks")
