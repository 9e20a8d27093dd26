"""Current-state tables are merged in place, and a merge that breaks off leaves them readable."""

import datetime as dt
import json

from reelhouse import schemas
from reelhouse.plans.dimensions import merge_genre_names
from reelhouse.plans.loads import rebuild_from_scratch
from reelhouse.sources.warehouse import Warehouse, complete_versions, merge_into

DAYS = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]


def test_two_merges_with_a_broken_one_between(spark, tmp_path):
    def merge(day, names):  # genre lists made up for this test
        body = json.dumps({"genres": [{"id": i, "name": n} for i, n in names.items()]})
        calls = spark.createDataFrame([(day, DAYS[day], 200, body)], schemas.GENRE_LISTS)
        table = merge_into(spark, str(tmp_path), "genre_names", lambda current: merge_genre_names(current, calls))
        seen = table.selectExpr("id_genre", "name", "day(first_seen)", "day(last_seen)")
        return sorted(map(tuple, seen.collect()))

    assert merge(0, {18: "Drama", 35: "Comedy"}) == [(18, "Drama", 1, 1), (35, "Comedy", 1, 1)]
    (tmp_path / "v=2").mkdir()
    (tmp_path / "v=2" / "part-0.parquet").write_bytes(b"cut short")  # made up: a merge that broke off
    assert complete_versions(spark, str(tmp_path)) == [1]
    assert merge(2, {18: "Dramas", 99: "News"}) == [(18, "Dramas", 1, 3), (35, "Comedy", 1, 1), (99, "News", 3, 3)]


def test_a_rebuild_keeps_the_marks_of_other_flows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "old"))
    wh.init(DAYS[0])
    wh.advance_watermark("ingest", DAYS[1])
    fresh = rebuild_from_scratch(wh, str(tmp_path / "new"), DAYS[2])
    marks = Warehouse(spark, fresh.root).marks().groupBy("flow_name").agg({"last_value": "max"})
    assert {name: mark.day for name, mark in marks.collect()} == {"ingest": 2, "transform": 3}
