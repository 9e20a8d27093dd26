"""Counts and de-duplication kept current while export batches stream in.

Sources are streams of export rows (title, date, insert_timestamp), one load batch
after another. Each job drains what is available (or runs on a processing-time
trigger), keeps its progress in a checkpoint folder, and writes through
``foreachBatch``:

* count tables (by week, by genre) are small, one row per key. Micro-batch ``N`` writes
  a complete new version ``v=N`` computed from version ``N-1`` plus the batch's new
  viewings, so a replayed batch rewrites the same version and never double-counts;
* emission tables (first sightings) are append-only: micro-batch ``N`` writes
  ``batch_id=N`` with the rows no earlier batch emitted, again replacing itself on replay.

The days each title was watched are kept as an emission table too, beside the counts, so
a viewing of any age still counts once and nothing is dropped for lateness. They are packed
into one row per title and eight weeks, and no executor has to hold them in memory.
"""

from __future__ import annotations

from datetime import date
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.functions.dates import parse_view_day
from reelhouse.functions.text import is_loadable_title
from reelhouse.sources.tables import empty_frame
from reelhouse.sources.warehouse import complete_versions, path_exists
from reelhouse.streaming.file_ingest import ANY_AGE

DRAIN = {"availableNow": True}


def watch_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export rows landed as Parquet files under ``folder``, streamed in arrival order,
    whatever the files' age."""
    reader = spark.readStream.schema(schemas.WATCH_LOG).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None):
    query = (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or DRAIN)).start())
    if (trigger or DRAIN).get("availableNow"):
        query.awaitTermination()
    return query


# -- versioned count tables --------------------------------------------------------------

def _count_schema(key: str, key_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(key, key_type), T.StructField("n_views", T.LongType()),
                         T.StructField("v", T.LongType())])


def _version(spark: SparkSession, path: str, key: str, key_type: T.DataType, version: int | None) -> DataFrame:
    schema = _count_schema(key, key_type)
    if version is None:
        return empty_frame(spark, schema).select(key, "n_views")
    return spark.read.schema(schema).parquet(f"{path}/v={version}").select(key, "n_views")


def read_counts(spark: SparkSession, path: str, key: str, key_type: T.DataType) -> DataFrame:
    """The latest complete version of a count table: (key, n_views)."""
    versions = complete_versions(spark, path)
    return _version(spark, path, key, key_type, max(versions) if versions else None)


def count_upserter(path: str, key: str, key_type: T.DataType) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer adding a micro-batch's (key, n) increments to the count table.
    Version ``N`` is built from the newest complete version before ``N`` only, so the
    work per batch does not grow with the number of versions kept."""
    def write(increments: DataFrame, batch_id: int) -> None:
        spark = increments.sparkSession
        inc = increments.groupBy(key).agg(F.sum("n").alias("inc"))
        earlier = [v for v in complete_versions(spark, path) if v < batch_id]
        previous = _version(spark, path, key, key_type, max(earlier) if earlier else None)
        merged = (previous.join(inc, key, "full_outer")
                  .select(key, (F.coalesce("n_views", F.lit(0)) + F.coalesce("inc", F.lit(0))).alias("n_views"),
                          F.lit(batch_id).cast("long").alias("v")))
        merged.write.mode("overwrite").parquet(f"{path}/v={batch_id}")
    return write


def stream_weekly_views(batches: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Distinct viewings per Monday-based week, kept current as batches arrive."""
    upsert = count_upserter(out, "week_start", T.DateType())

    def write(batch: DataFrame, batch_id: int) -> None:
        weeks = (new_viewings(batch, f"{out}_viewings", batch_id)
                 .select("period", "days", F.explode(F.sequence(F.lit(0), F.lit(PERIOD - 7), F.lit(7))).alias("first"))
                 .select(F.date_add(F.lit(FIRST_MONDAY), F.col("period") * PERIOD + F.col("first")).alias("week_start"),
                         F.bit_count(F.call_function("shiftright", "days", "first").bitwiseAND(0b1111111)).alias("n")))
        upsert(weeks.where(F.col("n") > 0), batch_id)
    return _run(batches, write, checkpoint, trigger)


def stream_genre_counts(batches: DataFrame, title_genres: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None):
    """Distinct viewings per genre, kept current as batches arrive. ``title_genres`` is a
    static (title, genre) table; a viewing counts once in each of its title's genres."""
    upsert = count_upserter(out, "genre", T.StringType())

    def write(batch: DataFrame, batch_id: int) -> None:
        viewings = new_viewings(batch, f"{out}_viewings", batch_id)
        upsert(viewings.join(title_genres, "title").select("genre", F.bit_count("days").alias("n")), batch_id)
    return _run(batches, write, checkpoint, trigger)


# -- append-only emission tables ---------------------------------------------------------

def _emitted_before(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):
        return empty_frame(spark, with_batch)
    return spark.read.schema(with_batch).parquet(path).where(F.col("batch_id") < batch_id)


PERIOD = 56  # days, whole weeks, as many as a long has bits for
FIRST_MONDAY = date(1970, 1, 5)  # period 0 starts here
WATCHED_SCHEMA = T.StructType([T.StructField("title", T.StringType()), T.StructField("period", T.IntegerType()),
                               T.StructField("days", T.LongType())])


def new_viewings(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The (title, day) viewings of a micro-batch that no earlier one had: for each title and
    period, ``days`` has a bit for each new day. They are added to the emission table at ``path``."""
    spark = batch.sparkSession
    day = F.date_diff("day", F.lit(FIRST_MONDAY))
    # A row without a readable day has no bit, so it leaves with the periods that bring nothing new.
    arrived = (batch.where(is_loadable_title("title")).select("title", parse_view_day("date").alias("day"))
               .select("title", F.floor(day / PERIOD).cast("int").alias("period"),
                       F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(PERIOD))).alias("days"),
                       F.lit(0).cast("long").alias("seen")))
    before = (_emitted_before(spark, path, WATCHED_SCHEMA, batch_id)
              .select("title", "period", F.lit(0).cast("long").alias("days"), F.col("days").alias("seen")))
    fresh = (arrived.unionByName(before).groupBy("title", "period")
             .agg(F.bit_or("days").alias("days"), F.bit_or("seen").alias("seen"))
             .select("title", "period", F.col("days").bitwiseAND(F.bitwise_not("seen")).alias("days"))
             .where(F.col("days") != 0))
    added = f"{path}/batch_id={batch_id}"
    fresh.write.mode("overwrite").parquet(added)
    return spark.read.schema(WATCHED_SCHEMA).parquet(added)


DEDUP_SCHEMA = T.StructType([T.StructField("title", T.StringType()), T.StructField("date", T.StringType()),
                             T.StructField("first_loaded", T.TimestampType())])


def stream_dedup_viewings(batches: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Emit each exported (title, date) once, with the load time it first arrived at.

    Within a micro-batch the pair's earliest stamp is kept (a micro-batch may hold
    several load batches); pairs emitted by earlier micro-batches are suppressed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = (batch.where(F.col("title").isNotNull() & F.col("date").isNotNull())
                  .groupBy("title", "date").agg(F.min("insert_timestamp").alias("first_loaded")))
        seen = _emitted_before(spark, out, DEDUP_SCHEMA, batch_id).select("title", "date")
        fresh = firsts.join(seen, ["title", "date"], "left_anti")
        fresh.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return _run(batches, write, checkpoint, trigger)


def read_emitted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row an emission table holds, over all micro-batches."""
    if not path_exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


NEW_TITLE_SCHEMA = T.StructType([T.StructField("title", T.StringType()),
                                 T.StructField("first_seen", T.TimestampType()),
                                 T.StructField("n_rows", T.LongType()),
                                 T.StructField("is_new", T.BooleanType())])


def stream_new_titles(batches: DataFrame, known_titles: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None):
    """Track watched titles the movie dimension lacks. Each micro-batch appends its
    per-title row counts; ``is_new`` marks the batch that first saw the title, which is
    when it is emitted for lookup. ``known_titles`` is a static ``title`` table."""
    known = known_titles.where(F.col("title").isNotNull()).select("title").distinct()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        per_title = (batch.where(is_loadable_title("title"))
                     .groupBy("title").agg(F.min("insert_timestamp").alias("first_seen"),
                                           F.count(F.lit(1)).alias("n_rows"))
                     .join(known, "title", "left_anti"))
        # Each title seen has one row that was new.
        seen = _emitted_before(spark, out, NEW_TITLE_SCHEMA, batch_id).where("is_new").select("title", F.lit(True).alias("seen"))
        rows = (per_title.join(seen, "title", "left")
                .withColumn("is_new", F.col("seen").isNull()).drop("seen"))
        rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return _run(batches, write, checkpoint, trigger)


def new_titles_so_far(spark: SparkSession, out: str) -> DataFrame:
    """Per title tracked by ``stream_new_titles``: first sighting and rows over the stream."""
    rows = read_emitted(spark, out, NEW_TITLE_SCHEMA)
    return rows.groupBy("title").agg(F.min("first_seen").alias("first_seen"), F.sum("n_rows").alias("n_rows"))
