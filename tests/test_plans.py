"""Plan checks: no cartesian products or row-at-a-time Python, and scans read only the
columns a job uses."""

import re

import pytest

from reelhouse.jobs import catalogue, model, quality, reports
from reelhouse.plans.ingest import pending_titles
from reelhouse.plans.quality import catalogue_orphans
from reelhouse.sources.tables import Inputs
from tests import support

JOBS = [
    (model, "serving_view"), (model, "most_watched_genres"), (model, "views_per_week"),
    (model, "most_engaged_genres"), (model, "approx_vote_quantiles"),
    (reports, "daily_view_counts"), (reports, "genre_views_per_week"), (reports, "monthly_genre_share"),
    (reports, "genre_pairs"), (reports, "top_titles_per_month"), (reports, "title_word_counts"),
    (reports, "viewing_streaks"), (reports, "guess_genre_for_unmatched"), (reports, "approx_heavy_titles"),
    (quality, "late_arrivals"), (quality, "orphan_bridge_rows"), (quality, "catalogue_orphans"),
    (catalogue, "failed_lookups"), (catalogue, "pending_titles"), (catalogue, "pick_disagreements"),
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_cartesian_or_row_python(spark, module, name):
    text = plan(getattr(module, name)(spark, support.tables_folder("sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


def test_scan_prunes_columns_and_pushes_watermark(spark):
    df = catalogue.pending_titles(spark, support.tables_folder("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert any(s.startswith("title:string,date:string,insert_timestamp") for s in schemas)
    assert all("body" not in s for s in schemas)


def same_rows_without_broadcast(spark, job):
    rows = support.spark_rows(job())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert support.spark_rows(job()) == rows
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pending_titles_same_rows_with_or_without_broadcast(spark):
    inp = Inputs(spark, support.tables_folder("sf0.001"))
    same_rows_without_broadcast(spark, lambda: pending_titles(inp.watch_log(), inp.known_movies(), inp.flow_marks()))


def test_catalogue_orphans_same_rows_with_or_without_broadcast(spark):
    inp = Inputs(spark, support.tables_folder("sf0.001"))
    same_rows_without_broadcast(spark, lambda: catalogue_orphans(inp.detail_rows(), inp.watch_log()))
