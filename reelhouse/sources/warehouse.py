"""The Parquet warehouse: typed tables under one root folder.

A table is a folder of Parquet files. Appends go to a sub-folder per load
(``load_id=<id>``) written with overwrite, so repeating a load - a retry after a crash,
a replayed micro-batch - replaces its own rows instead of adding them twice. A table can
be layered over a read-only *base* (an existing dataset or DataFrame, for example the
state earlier loads left elsewhere); reads return base and own rows together, writes
only ever touch the warehouse's own folder.

A table can also be rewritten as a whole (``Warehouse.rewrite``). The new rows form the next
generation of the table, a folder beside the old one, which readers take once it is complete.
A rewrite that breaks off therefore changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.operators.joins import union_batches
from reelhouse.sources.tables import conform, empty_frame

LOAD_COLUMN = "load_id"
REWRITTEN = "rewritten"  # load id of the rows that a rewrite left


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder (none if it does not exist)."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(folder)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """The versions ``v=<n>`` of a table that are wholly written, from its folder names (no data read)."""
    return [int(n[2:]) for n in folder_names(spark, path) if n.startswith("v=") and path_exists(spark, f"{path}/{n}/_SUCCESS")]


def merge_into(spark: SparkSession, path: str, table: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Replace a current-state table with what ``merge`` makes of it (None at first).

    The result is written as the next version beside the others, and the newest complete
    version is the table. A merge that breaks off therefore leaves the table as it was."""
    schema = schemas.WAREHOUSE[table]
    last = max(complete_versions(spark, path), default=0)
    current = spark.read.schema(schema).parquet(f"{path}/v={last}") if last else None
    conform(merge(current), schema).write.mode("overwrite").parquet(f"{path}/v={last + 1}")
    return spark.read.schema(schema).parquet(f"{path}/v={last + 1}")


def load_tag(name: str, ts: datetime) -> str:
    """A folder-safe load id such as ``dim_movie-20250110T000000000000``."""
    return f"{name}-{ts.astimezone(timezone.utc):%Y%m%dT%H%M%S%f}"


class Warehouse:
    """Tables of ``schemas.WAREHOUSE`` under ``root``, optionally layered over ``base``.

    ``base`` maps a table name to a Parquet path or a DataFrame holding rows that count as
    part of the table but are never written by it.
    """

    def __init__(self, spark: SparkSession, root: str, base: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def generation(self, table: str) -> int:
        """How often the table was rewritten: its newest complete generation."""
        numbers = [n.rpartition(".")[2] for n in folder_names(self.spark, self.root) if n.rpartition(".")[0] == table]
        return max((int(n) for n in numbers if path_exists(self.spark, f"{self.path(table)}.{n}/{LOAD_COLUMN}={REWRITTEN}/_SUCCESS")),
                   default=0)

    def data_path(self, table: str) -> str:
        """The folder of the table's current generation."""
        n = self.generation(table)
        return f"{self.path(table)}.{n}" if n else self.path(table)

    def schema(self, table: str) -> T.StructType:
        return schemas.WAREHOUSE[table]

    def empty(self, table: str) -> DataFrame:
        return empty_frame(self.spark, self.schema(table))

    def _base(self, table: str) -> DataFrame | None:
        src = self.base.get(table)
        if src is None or self.generation(table):
            return None
        df = src if isinstance(src, DataFrame) else self.spark.read.parquet(src)
        return conform(df, self.schema(table))

    def _out_schema(self, table: str, with_partition: bool) -> T.StructType:
        schema = self.schema(table)
        if with_partition and table in schemas.PARTITIONED:
            name, dtype, _ = schemas.PARTITIONED[table]
            schema = T.StructType(schema.fields + [T.StructField(name, dtype)])
        return schema

    def own(self, table: str, exclude_load: str | None = None,
            with_partition: bool = False) -> DataFrame | None:
        """Rows this warehouse wrote to ``table`` (None when it wrote none). With
        ``with_partition``, a partitioned table keeps its partition column, so filters and
        semi joins on it prune folders."""
        path = self.data_path(table)
        if not path_exists(self.spark, path):
            return None
        schema = self._out_schema(table, with_partition)
        if path_exists(self.spark, f"{path}/_SUCCESS"):  # an overwritten (staging) table
            return conform(self.spark.read.schema(schema).parquet(path), schema)
        full = self._out_schema(table, True)
        with_load = T.StructType(full.fields + [T.StructField(LOAD_COLUMN, T.StringType())])
        df = self.spark.read.schema(with_load).option("basePath", path).parquet(path)
        if exclude_load is not None:
            df = df.where(F.col(LOAD_COLUMN) != exclude_load)
        return conform(df, schema)

    def read(self, table: str, exclude_load: str | None = None, with_partition: bool = False) -> DataFrame:
        """All rows of ``table``: base rows plus own rows (minus one load if asked)."""
        base = self._base(table)
        if base is not None and with_partition and table in schemas.PARTITIONED:
            name, _, source = schemas.PARTITIONED[table]
            base = base.withColumn(name, F.trunc(F.col(source).cast("date"), "month"))
        parts = [p for p in (base, self.own(table, exclude_load, with_partition)) if p is not None]
        if not parts:
            return empty_frame(self.spark, self._out_schema(table, with_partition))
        return union_batches(parts)

    def has_load(self, table: str, load: str) -> bool:
        """Whether a load's rows are wholly written."""
        return path_exists(self.spark, f"{self.data_path(table)}/{LOAD_COLUMN}={load}/_SUCCESS")

    def load_rows(self, table: str, load: str) -> DataFrame:
        """The rows one load appended."""
        path = f"{self.data_path(table)}/{LOAD_COLUMN}={load}"
        if not path_exists(self.spark, path):
            return self.empty(table)
        schema = self.schema(table)
        full = self._out_schema(table, True)
        return conform(self.spark.read.schema(full).option("basePath", path).parquet(path), schema)

    def append(self, table: str, df: DataFrame, load: str) -> None:
        """Append ``df`` as load ``load``; writing the same load again replaces it.
        Partitioned tables are split by their partition column inside the load folder."""
        self._write_load(table, df, f"{self.data_path(table)}/{LOAD_COLUMN}={load}")

    def rewrite(self, table: str, df: DataFrame) -> None:
        """Replace all rows of ``table``, base rows included, by ``df``, which may read the table.
        The old generation's files stay until someone removes them."""
        self._write_load(table, df, f"{self.path(table)}.{self.generation(table) + 1}/{LOAD_COLUMN}={REWRITTEN}")

    def _write_load(self, table: str, df: DataFrame, path: str) -> None:
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema(table).fields])
        writer = out.write.mode("overwrite")
        if table in schemas.PARTITIONED:
            name, _, source = schemas.PARTITIONED[table]
            out = out.withColumn(name, F.trunc(F.col(source).cast("date"), "month"))
            # Static: a retried load with fewer months leaves none of the earlier ones.
            writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(name)
        writer.parquet(path)

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace a (staging) table with ``df``."""
        conform(df, self.schema(table)).write.mode("overwrite").parquet(self.path(table))

    def init(self, seed_ts: datetime, flows: tuple[str, ...] = ("ingest", "transform")) -> None:
        """Create every table that does not exist yet (empty, typed) and seed the flows'
        watermarks at ``seed_ts``, each that the control table lacks. Safe to repeat."""
        for table, schema in schemas.WAREHOUSE.items():
            if table in self.base or path_exists(self.spark, self.data_path(table)):
                continue
            self.append(table, self.empty(table), "init")
        seeded = {r[0] for r in self.marks().where(F.col("flow_name").isin(*flows)).select("flow_name").distinct().collect()}
        rows = [(flow, seed_ts, seed_ts) for flow in flows if flow not in seeded]
        if rows:
            self.append("cfg_flow_manager", self.spark.createDataFrame(rows, schemas.FLOW_MARKS),
                        load_tag("seed-" + "-".join(r[0] for r in rows), seed_ts))

    # -- watermarks --------------------------------------------------------------------

    def marks(self) -> DataFrame:
        return self.read("cfg_flow_manager")

    def advance_watermark(self, flow: str, cutoff: datetime, run_ts: datetime | None = None) -> None:
        """Record ``cutoff`` as a new mark of ``flow``. A flow's current mark is the greatest
        of its marks, so other flows are untouched and recording a cutoff twice changes
        nothing. Call it only after the flow's loads have succeeded."""
        stamp = run_ts or datetime.now(timezone.utc)
        row = self.spark.createDataFrame([(flow, cutoff, stamp)], schemas.FLOW_MARKS)
        self.append("cfg_flow_manager", row, load_tag(f"mark-{flow}", cutoff))


def just_after(ts: datetime) -> datetime:
    """The cutoff of a run: one microsecond after its start, so the rows of the run's own
    instant are processed now and rows arriving later wait for the next run."""
    return ts + timedelta(microseconds=1)
