"""Warehouse plumbing: idempotent initialisation, loads replacing themselves, watermarks,
and the small operators around them. Rows are invented for the test."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.catalogue import split_failed_lookups
from reelhouse.operators.joins import distinct_rows, project_with_audit, union_batches
from reelhouse.sources.warehouse import Warehouse

UTC = dt.timezone.utc
SEED = dt.datetime(2025, 1, 1, tzinfo=UTC)


def test_init_is_idempotent_and_seeds_marks(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="reelhouse-wh-"))
    wh.init(SEED)
    wh.init(SEED + dt.timedelta(days=3))
    marks = sorted((r.flow_name, r.last_value.replace(tzinfo=None)) for r in wh.marks().collect())
    assert marks == [("ingest", SEED.replace(tzinfo=None)), ("transform", SEED.replace(tzinfo=None))]
    assert wh.read("fct_streaming").count() == 0
    assert wh.read("dim_movie").schema == schemas.WAREHOUSE["dim_movie"]


def test_append_replaces_its_own_load_and_marks_keep_the_greatest(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="reelhouse-wh-"))
    rows = spark.createDataFrame([("a", "1/1/2024", SEED)], schemas.WATCH_LOG)
    wh.append("raw_movie", rows, "load-1")
    wh.append("raw_movie", rows, "load-1")
    wh.append("raw_movie", rows, "load-2")
    assert wh.read("raw_movie").count() == 2
    assert wh.read("raw_movie", exclude_load="load-1").count() == 1
    later = SEED + dt.timedelta(days=1)
    wh.advance_watermark("transform", later)
    wh.advance_watermark("transform", SEED)
    wh.advance_watermark("transform", later)
    mark = wh.marks().where(F.col("flow_name") == "transform").agg(F.max("last_value")).first()[0]
    assert mark.replace(tzinfo=None) == later.replace(tzinfo=None)
    assert wh.marks().count() == 2


def test_split_failed_lookups(spark):
    calls = [(1, "a", 200, json.dumps({"results": [{"id": 1}]}), SEED), (2, "b", 500, "{}", SEED),
             (3, "c", 200, '{"results": [', SEED), (4, "d", None, None, SEED), (5, "e", 200, "{}", SEED)]
    ok, failed = split_failed_lookups(spark.createDataFrame(calls, schemas.TITLE_LOOKUPS))
    assert [r.lookup_id for r in ok.collect()] == [1]
    assert sorted(r.lookup_id for r in failed.collect()) == [2, 3, 4, 5]


def test_small_operators(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], "id long, t string")
    b = spark.createDataFrame([(2,)], "id long")
    assert union_batches([a, b]).count() == 4
    assert distinct_rows(a, ["id", "t"]).count() == 2
    out = project_with_audit(a, {"id": "id_movie"}, SEED)
    assert out.columns == ["id_movie", "insert_timestamp"]
