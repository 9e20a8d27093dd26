"""Live counts count a viewing once, whichever batches bring it, without state held in memory."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.streaming import live_counts as live

LOADED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def batch(spark, *rows):
    return spark.createDataFrame([(*r, LOADED) for r in rows], schemas.WATCH_LOG)


def test_viewings_are_new_once_and_a_replayed_batch_changes_nothing(spark, tmp_path):
    # Export rows invented for this test.
    batches = [batch(spark, ("A", "4/1/1970"), ("A", "04/01/1970"), ("A", "1/3/2024"), ("B", "31/02/2024"), ("B", None), (None, "1/3/2024")),
               batch(spark, ("A", "1/3/2024"), ("A", "2/3/2024"), ("b: limited series", "2/3/2024"))]

    def new(i):
        return {r.title: r.n for r in live.new_viewings(batches[i], str(tmp_path), i).groupBy("title")
                .agg(F.sum(F.bit_count("days")).alias("n")).collect()}
    assert [new(0), new(1), new(1), new(0)] == [{"A": 2}, {"A": 1}, {"A": 1}, {"A": 2}]


def test_weeks_of_any_age_are_counted_without_a_state_store(spark, tmp_path):
    days = ["4/1/1970", "5/1/1970", "3/3/2024", "4/3/2024", "10/3/2024", "11/3/2024"]
    batch(spark, *[("A", d) for d in days]).write.parquet(str(tmp_path / "feed/1"))
    live.stream_weekly_views(live.watch_log_stream(spark, str(tmp_path / "feed/*")), str(tmp_path / "out"), str(tmp_path / "progress"))
    got = {(r.week_start.isoformat(), r.n_views) for r in live.read_counts(spark, str(tmp_path / "out"), "week_start", T.DateType()).collect()}
    assert got == {("1969-12-29", 1), ("1970-01-05", 1), ("2024-02-26", 1), ("2024-03-04", 2), ("2024-03-11", 1)}
    assert not os.path.exists(tmp_path / "progress/state")


def test_a_title_is_new_in_one_batch_only(spark, tmp_path):
    for i, titles in enumerate(["AB", "BC", "ABC"]):
        batch(spark, *[(t, "1/3/2024") for t in titles]).coalesce(1).write.parquet(str(tmp_path / f"feed/{i}"))
    known = batch(spark, ("C", None)).select("title")
    live.stream_new_titles(live.watch_log_stream(spark, str(tmp_path / "feed/*"), 1), known, str(tmp_path / "out"), str(tmp_path / "progress"))
    rows = live.read_emitted(spark, str(tmp_path / "out"), live.NEW_TITLE_SCHEMA)
    assert sorted(r.title for r in rows.where("is_new").collect()) == ["A", "B"]
    assert {(r.title, r.n_rows) for r in live.new_titles_so_far(spark, str(tmp_path / "out")).collect()} == {("A", 2), ("B", 3)}
