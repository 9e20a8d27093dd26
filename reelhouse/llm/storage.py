"""Intermediate results written to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import new_work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    It cuts the lineage with files that outlive any executor, keeps Python steps from
    running twice, and gives later joins a plain scan, which Spark can split when a key is
    skewed.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand Python a few megabytes of rows at a time. Texts are long, and each task
    holds its batches twice: in the JVM's own memory and in Python's."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
