"""Incremental loading laws on small invented batches: the watermark boundary, late
viewings, empty batches, and batch-by-batch replay reaching the same facts as one load."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.plans import loads, model
from reelhouse.sources.warehouse import Warehouse

UTC = dt.timezone.utc
MARK = dt.datetime(2025, 1, 1, tzinfo=UTC)

# Export batches invented for this test: one stamped before the mark, one exactly on it,
# two later ones re-exporting earlier viewings and adding a late one (a 2023 viewing).
ROWS = [
    ("Blue Door", "05/02/2024", dt.datetime(2024, 12, 31, tzinfo=UTC)),
    ("Red Door", "06/02/2024", MARK),
    ("Blue Door", "05/02/2024", MARK),
    ("Blue Door", "05/02/2024", dt.datetime(2025, 1, 2, tzinfo=UTC)),
    ("Old Film", "01/01/2023", dt.datetime(2025, 1, 2, tzinfo=UTC)),
    ("Red Door", "31/02/2024", dt.datetime(2025, 1, 2, tzinfo=UTC)),
    ("Red Door", "06/02/2024", dt.datetime(2025, 1, 3, tzinfo=UTC)),
]
DETAILS = [(False, None, "18", 7, "en", "Blue Door", None, 1.0, None, "2001-01-01", "Blue Door", False, 6.0, 10,
            dt.datetime(2024, 12, 1, tzinfo=UTC))]


def warehouse(spark, rows):
    root = tempfile.mkdtemp(prefix="reelhouse-incr-")
    return Warehouse(spark, root, base={
        "raw_movie": spark.createDataFrame(rows, schemas.WATCH_LOG),
        "raw_movie_details": spark.createDataFrame(DETAILS, schemas.DETAIL_ROWS),
        "cfg_flow_manager": spark.createDataFrame([("transform", MARK, MARK)], schemas.FLOW_MARKS),
    })


def facts(wh):
    return sorted((r.title, r.streaming_date, r.id_movie) for r in wh.read("fct_streaming").collect())


def test_one_load_takes_rows_on_and_after_the_mark(spark):
    wh = warehouse(spark, ROWS)
    loads.run_transform(wh, dt.datetime(2025, 1, 4, tzinfo=UTC))
    assert facts(wh) == [("Blue Door", dt.datetime(2024, 2, 5), 7), ("Old Film", dt.datetime(2023, 1, 1), None),
                         ("Red Door", dt.datetime(2024, 2, 6), None)]
    quarantined = [(r.title, r.date, r.reason) for r in wh.read("quarantine_streaming").collect()]
    assert quarantined == [("Red Door", "31/02/2024", "bad_date")]


def test_replay_reaches_the_same_facts(spark):
    one = warehouse(spark, ROWS)
    loads.run_transform(one, dt.datetime(2025, 1, 4, tzinfo=UTC))
    replayed = warehouse(spark, ROWS)
    loads.replay_batches(replayed)
    assert facts(replayed) == facts(one)
    stamps = [r[0] for r in replayed.marks().where(F.col("flow_name") == "transform")
              .orderBy("last_value").select("last_value").collect()]
    assert len(stamps) == 1 + 3


def test_replay_reads_the_history_once(spark, monkeypatch):
    wh, read, tables = warehouse(spark, ROWS), Warehouse.read, []

    def noted(self, table, *args, **kwargs):
        tables.append(table)
        return read(self, table, *args, **kwargs)
    monkeypatch.setattr(Warehouse, "read", noted)
    loads.replay_batches(wh)
    assert tables.count("raw_movie") == 1 and tables.count("fct_streaming") == 3 + 1
    before = facts(wh)
    loads.replay_batches(wh)  # past the mark: the batches split off before are not loaded again
    assert facts(wh) == before and tables.count("fct_streaming") == 3 + 1 + 3


def test_empty_batch_adds_nothing(spark):
    wh = warehouse(spark, ROWS)
    loads.run_transform(wh, dt.datetime(2025, 1, 4, tzinfo=UTC))
    before = facts(wh)
    counts = {r[0]: r[1] for r in loads.run_transform(wh, dt.datetime(2025, 1, 5, tzinfo=UTC)).collect()}
    assert set(counts.values()) == {0} and facts(wh) == before


def test_rows_after_the_run_wait_for_the_next(spark):
    late_arrival = ROWS + [("New Film", "02/01/2025", dt.datetime(2025, 1, 6, tzinfo=UTC))]
    wh = warehouse(spark, late_arrival)
    loads.run_transform(wh, dt.datetime(2025, 1, 4, tzinfo=UTC))
    assert "New Film" not in {t for t, _, _ in facts(wh)}
    loads.run_transform(wh, dt.datetime(2025, 1, 7, tzinfo=UTC))
    assert "New Film" in {t for t, _, _ in facts(wh)}


def test_no_mark_loads_nothing(spark):
    wh = warehouse(spark, ROWS)
    wh.base["cfg_flow_manager"] = spark.createDataFrame([("Transform", MARK, MARK)], schemas.FLOW_MARKS)
    counts = {r[0]: r[1] for r in loads.run_transform(wh, dt.datetime(2025, 1, 4, tzinfo=UTC)).collect()}
    assert counts["fct_streaming"] == 0


@pytest.mark.parametrize("dedupe,expected", [(True, 3), (False, 3)])
def test_dedupe_flag_on_first_load(spark, dedupe, expected):
    wh = warehouse(spark, ROWS)
    loads.load_dim_movie(wh, dt.datetime(2025, 1, 4, tzinfo=UTC), dedupe=dedupe)
    assert wh.read("dim_movie").count() == expected


def test_fact_load_reads_only_months_of_new_viewings(spark):
    wh = warehouse(spark, ROWS)
    loads.run_transform(wh, dt.datetime(2025, 1, 4, tzinfo=UTC))
    pairs = model.export_pairs(wh.read("raw_movie"), F.lit(MARK), dt.datetime(2025, 1, 4, tzinfo=UTC))
    target = wh.read("fct_streaming", with_partition=True)
    staged = model.stage_fact(pairs, wh.read("dim_movie"), target)
    staged.collect()
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruningexpression(streaming_month" in plan


def test_months_of_new_viewings_come_from_the_grouped_viewings(spark):
    wh = warehouse(spark, ROWS)
    loads.run_transform(wh, dt.datetime(2025, 1, 4, tzinfo=UTC))
    pairs = model.export_pairs(wh.read("raw_movie"), F.lit(MARK))
    staged = model.stage_fact(pairs, wh.read("dim_movie"), wh.read("fct_streaming", with_partition=True))
    assert staged.collect() == []
    plan = staged._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert "ReusedExchange [title" in plan


def test_replay_splits_large_batches_into_files(spark, monkeypatch):
    wh = warehouse(spark, [("Blue Door", f"{day}/02/2024", MARK) for day in range(1, 25)])
    monkeypatch.setattr(loads, "ROWS_PER_FILE", 2)
    assert loads.replay_batches(wh).count() == 24
    batch = spark.read.parquet(wh.path("stg_batches"))
    assert batch.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] == 2


def test_movie_load_reads_only_titles_and_facts_are_grouped_once(spark, tmp_path):
    wh = warehouse(spark, ROWS)
    wh.read("raw_movie").write.parquet(str(tmp_path / "raw"))
    pairs = model.export_pairs(spark.read.parquet(str(tmp_path / "raw")), F.lit(MARK))
    movies = model.stage_dim_movie(pairs, wh.empty("raw_movie_details"), wh.empty("dim_movie"))
    assert "struct<title:string,insert_timestamp" in movies._jdf.queryExecution().executedPlan().toString()
    facts = model.stage_fact(pairs, wh.empty("dim_movie"), None)
    assert facts._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
