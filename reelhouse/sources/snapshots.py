"""Serving snapshots: the serving view written as one folder per viewing week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse import schemas

SNAPSHOT = T.StructType(schemas.SERVING_VIEW.fields + [T.StructField("week_start", T.DateType())])


def publish_by_week(view: DataFrame, folder: str) -> None:
    """Write rows under ``week_start=<day>`` sub-folders, replacing only the weeks present.

    The rebalance hint lets adaptive execution split a heavy week over several tasks
    while keeping each task's rows within few week folders, so files stay large."""
    (view.hint("rebalance", "week_start").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week_start").parquet(folder))


def read_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a published snapshot, with ``week_start`` from the folder names."""
    return spark.read.schema(SNAPSHOT).parquet(folder).select(*SNAPSHOT.fieldNames())
