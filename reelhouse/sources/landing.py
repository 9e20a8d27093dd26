"""The CSV landing zone: time-stamped snapshots of each feed, read back by folder.

Text survives the round trip unchanged: NULL is written as an unquoted empty field and
read back as NULL, '' is written quoted and stays '', white space is never trimmed, and
inner quotes are doubled.
"""

from __future__ import annotations

import csv
import re
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.operators.joins import union_batches
from reelhouse.sources.tables import empty_frame
from reelhouse.sources.warehouse import path_exists

# Read-side NULL marker that no exported field holds, so that only an unquoted empty
# field becomes NULL and a quoted empty field stays ''.
_NO_NULL_TEXT = "\u0000"

CSV_READ = {"header": "true", "escape": '"', "quote": '"', "nullValue": _NO_NULL_TEXT,
            "emptyValue": "", "enforceSchema": "false", "mode": "FAILFAST",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "encoding": "UTF-8"}
CSV_WRITE = {"header": "true", "escape": '"', "quote": '"', "nullValue": "",
             "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}

# Export files name their columns 'Title,Date'; they bind to the schema by name.
EXPORT_HEADER = {"title": "Title", "date": "Date"}


def snapshot_name(run_ts: datetime) -> str:
    """Folder name of one landing run, without colons: ``20250110T000000``."""
    return f"{run_ts.astimezone(timezone.utc):%Y%m%dT%H%M%S}"


def land_snapshot(df: DataFrame, landing_root: str, feed: str, run_ts: datetime) -> str:
    """Write a feed as CSV with a header into ``<landing_root>/<feed>/<run time>``.

    A snapshot that is already complete stays as it is, so a run can be repeated."""
    path = f"{landing_root.rstrip('/')}/{feed}/{snapshot_name(run_ts)}"
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return path
    out = df
    if feed == "history":
        out = df.select([df[c].alias(EXPORT_HEADER.get(c, c)) for c in df.columns])
    out.write.mode("append").options(**CSV_WRITE).csv(path)
    return path


def _exact(path: str) -> str:
    """A path whose name holds no wildcards for Spark's readers."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _breaks_off() -> Column:
    """Whether a line ends inside quotes. Quotes within a field are doubled, so only a line break
    inside quotes leaves a line with an odd number of them."""
    return (F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1


def _listed(lines: DataFrame) -> DataFrame:
    """``file, header, whole`` of CSV files read as text: the first line that holds text, and whether
    the file must be read whole because a field holds a line break. Files without text are left out."""
    # A file's first line is the first that the task reading its start meets.
    first = F.when((F.col("start") == 0) & (F.trim("value") != ""), F.col("line"))
    return (lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
            .withColumn("line", F.monotonically_increasing_id()).groupBy("file")
            .agg(F.min_by("value", first).alias("header"), F.max(_breaks_off()).alias("whole"))
            .where(F.col("header").isNotNull()))


def _read(spark: SparkSession, files: list[str], whole: bool, schema: T.StructType, **options) -> DataFrame:
    """CSV files as listed by ``_listed``. Only those that must be are read whole, one task each."""
    return (spark.read.schema(schema).options(**CSV_READ | options).option("multiLine", str(whole).lower())
            .csv([_exact(unquote(f)) for f in files]))


def read_history(spark: SparkSession, files: list[str]) -> DataFrame:
    """The lines of viewing-export CSV files as (title, date) text.

    Columns are found by the names in each file's header line, in any case and order, with
    or without other columns. A file without lines adds nothing; a header that lacks a name
    is an error. Files with the same header are read together."""
    columns = schemas.EXPORT.fieldNames()
    parts = [empty_frame(spark, schemas.EXPORT)]
    if files:
        found = _listed(spark.read.text([_exact(f) for f in files]))
        for header, whole, same in found.groupBy("header", "whole").agg(F.collect_list("file")).collect():
            names = [n.strip().lower() for n in next(csv.reader([header.removeprefix("\ufeff")]))]
            if not set(columns) <= set(names):
                raise ValueError(f"the header {header!r} of {same[0]} lacks a column of {columns}")
            schema = T.StructType([T.StructField(n if n in columns else f"_{i}", T.StringType()) for i, n in enumerate(names)])
            parts.append(_read(spark, same, whole, schema, enforceSchema="true").select(*columns))
    return union_batches(parts)


def _scan(spark: SparkSession, folder: str, schema: T.StructType, *columns) -> tuple[list[str], list[DataFrame]]:
    """The CSV files under ``folder`` that hold text, and their rows with the declared schema and any
    further ``columns``: of those read in parts, and of those read whole."""
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(folder)
    found = (lines.groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.max(_breaks_off()).alias("whole"), F.max(F.trim("value") != "").alias("filled")).where("filled"))
    groups = found.groupBy("whole").agg(F.collect_list("file")).collect()
    return ([file for _, files in groups for file in files],
            [_read(spark, files, whole, schema).select(*schema.names, *columns) for whole, files in groups])


def scan_landing(spark: SparkSession, folder: str, schema: T.StructType = schemas.EXPORT) -> DataFrame:
    """Every CSV file under ``folder``, at any depth, parsed with the declared schema. Fields may
    hold line breaks, as catalogue overviews do."""
    return union_batches(_scan(spark, folder, schema)[1], like=empty_frame(spark, schema))


def read_archive(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of a feed's archived CSV files, each with its load time as ``insert_timestamp``.

    The time is the last one in the file's path, a folder or file name such as ``20250110T000000``
    (UTC), with up to six more digits for parts of a second. A file without one is an error."""
    path = F.col("file")
    second, fraction = (F.regexp_extract(path, r".*([0-9]{8}T[0-9]{6})([0-9]{0,6})", i) for i in (1, 2))
    loaded = F.try_to_timestamp(F.concat(second, F.lit("."), F.rpad(fraction, 6, "0"), F.lit("Z")), F.lit("yyyyMMdd'T'HHmmss.SSSSSSX"))
    missing = F.raise_error(F.concat(F.lit("no load time in the path of "), path))
    files, parts = _scan(spark, folder, schema, F.col("_metadata.file_path").alias("file"))
    # The time is worked out once a file; every row only looks it up.
    times = spark.createDataFrame([(f,) for f in files], "file string").select("file", loaded.alias("insert_timestamp"))
    rows = [part.join(F.broadcast(times), "file", "left").withColumn("insert_timestamp", F.coalesce("insert_timestamp", missing)) for part in parts]
    return union_batches(rows, like=empty_frame(spark, schemas.with_audit(schema)))
