"""Consume-once ingestion of landed CSV export files into the raw history table.

The file stream carries file names only, and its checkpoint guarantees that each file is
taken once, across runs and restarts. Each micro-batch reads its files, appends their rows,
and then stores the list of files beside the table. Files on the lists of finished batches
are moved from the landing folder to the archive folder, keeping their relative paths, so a
replayed batch always finds its files, and a file with only a header is archived like any
other. Spark lists no files of zero bytes, so those stay where they are.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.landing import read_history
from reelhouse.sources.warehouse import LOAD_COLUMN, Warehouse, path_exists

#: Copied exports often keep an old modification time. By default a file stream passes over files
#: a week older than the newest it has seen.
ANY_AGE = {"maxFileAge": "36500d"}


def export_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``path`` of each export file landed under ``landing`` (any depth, any modification
    time), as a stream. The files' content is not read."""
    reader = (spark.readStream.format("binaryFile")
              .schema("path string, modificationTime timestamp, length long, content binary")
              .options(**ANY_AGE).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing).select("path")


def _load_id(stream_name: str, batch_id: int) -> str:
    return f"{stream_name}-{batch_id:012d}"


def _file_lists(wh: Warehouse, table: str) -> str:
    return f"{wh.path(table)}_files"


def archive_consumed(wh: Warehouse, table: str, stream_name: str, landing: str, archive: str,
                     batch_id: int | None = None) -> int:
    """Move the landed files that finished batches of ``stream_name`` read to ``archive``; with
    ``batch_id``, those of that batch alone. Only files still in the landing folder are
    touched; returns how many moved. The names collected are those of the landing folder's
    current files, a bounded list."""
    spark = wh.spark
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(landing)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    lists = _file_lists(wh, table)
    if not fs.exists(root) or not path_exists(spark, lists):
        return 0
    root_path = fs.makeQualified(root).toUri().getPath().rstrip("/")
    present = []
    files = fs.listFiles(root, True)
    while files.hasNext():
        path = files.next().getPath()
        if path.getName().endswith(".csv"):
            present.append((path.toString(), path.toUri().getPath()[len(root_path):].lstrip("/")))
    if not present:
        return 0
    consumed = spark.read.schema(f"path string, {LOAD_COLUMN} string").parquet(lists)
    load = F.col(LOAD_COLUMN)
    consumed = consumed.where(load.startswith(f"{stream_name}-") if batch_id is None else load == _load_id(stream_name, batch_id))
    landed = spark.createDataFrame(present, "path string, name string")
    moved = 0
    for row in landed.join(consumed, "path", "left_semi").collect():
        target = jvm.org.apache.hadoop.fs.Path(f"{archive.rstrip('/')}/{row.name}")
        fs.mkdirs(target.getParent())
        if fs.rename(jvm.org.apache.hadoop.fs.Path(row.path), target):
            moved += 1
    return moved


def append_batches_to(wh: Warehouse, table: str, stream_name: str, stamp: Callable[[int], datetime],
                      landing: str | None = None, archive: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer appending the rows of each micro-batch's files to ``table``,
    stamped with ``stamp(batch_id)``. The load id is the stream and batch id, so a replayed
    batch replaces its own rows. With ``archive``, the files of the batch before, which is
    committed, are archived as each batch starts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if archive:
            archive_consumed(wh, table, stream_name, landing, archive, batch_id - 1)
        load = _load_id(stream_name, batch_id)
        files = [row.path for row in batch.collect()]  # the stream's own list of the batch
        rows = read_history(wh.spark, files)
        wh.append(table, rows.withColumn("insert_timestamp", F.lit(stamp(batch_id)).cast("timestamp")), load)
        batch.write.mode("overwrite").parquet(f"{_file_lists(wh, table)}/{LOAD_COLUMN}={load}")
    return write


def ingest_new_files(wh: Warehouse, landing: str, archive: str, checkpoint: str,
                     run_ts: datetime, stream_name: str = "history") -> None:
    """Load every export file landed since the last run into ``raw_movie``, stamped with
    this run's ``run_ts``, then stop and archive the consumed files. Files already
    consumed (per the checkpoint) are never read again."""
    stream = export_file_stream(wh.spark, landing)
    query = (stream.writeStream
             .foreachBatch(append_batches_to(wh, "raw_movie", stream_name, lambda _id: run_ts))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    archive_consumed(wh, "raw_movie", stream_name, landing, archive)


def stream_export_files(wh: Warehouse, landing: str, archive: str, checkpoint: str,
                        trigger: dict | None = None, stream_name: str = "history-live",
                        max_files_per_trigger: int | None = None):
    """Continuously load export files as they land into ``raw_movie``. Each micro-batch is
    stamped with the time it was loaded; files of committed batches are archived as the
    next batch starts. Returns the running query; with ``trigger={"availableNow": True}``
    it stops once the folder is drained (call ``archive_consumed`` afterwards to archive
    the last batch's files)."""
    loaded_at: dict[int, datetime] = {}

    def stamp(batch_id: int) -> datetime:
        return loaded_at.setdefault(batch_id, datetime.now(timezone.utc))

    stream = export_file_stream(wh.spark, landing, max_files_per_trigger)
    return (stream.writeStream
            .foreachBatch(append_batches_to(wh, "raw_movie", stream_name, stamp, landing, archive))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())
