"""Inputs that once went wrong: time zones, text after JSON, failing look-ups."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.catalogue import is_json, parse_search_results
from reelhouse.functions.keys import fact_key
from reelhouse.functions.text import normal_title
from reelhouse.operators.filters import mark_literal
from reelhouse.plans.reports import series_views_by_show
from reelhouse.sources.catalogue import FetchingCatalogue


def test_fact_key_does_not_depend_on_the_session_zone(spark):
    day = spark.sql("select 'T' title, timestamp_ntz'2017-10-15 00:00:00' day")  # a midnight that Sao Paulo skipped
    keys = set()
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            keys.add(day.select(fact_key("title", "day")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(keys) == 1


def test_mark_keeps_its_instant_in_the_repeated_hour(spark):
    marks = spark.sql("select 'f' flow_name, timestamp'2024-11-03 06:30:00 UTC' last_value")
    assert marks.select(F.unix_micros(mark_literal(marks, "f")) == F.unix_micros("last_value")).first()[0]


def test_text_after_json_makes_a_body_unusable(spark):
    # Bodies made up for this test: whole, then with text after it, cut short, or not quite JSON.
    texts = ['{"results": []}', '{"results": []} junk', '{"results": [', "{'results': []}", '{"results": []}],[1', '{"results": []},1',
             '{"results": [{"id": NaN}]}', '{"results": []}{"results": []}', "", None]
    bodies = spark.createDataFrame(list(enumerate(texts)), "id int, body string")
    assert [r[0] for r in bodies.where(parse_search_results("body").isNotNull()).select("id").collect()] == [0]
    assert [r[0] for r in bodies.where(is_json("body")).select("id").collect()] == [0]


def test_one_whole_value_of_any_kind_is_json(spark):
    texts = ["{}", " [1, 2]\n", '"text"', "12.5", "null", '{"a": {"b": [true, null]}}', '{"a": 1, "a": 2}']
    assert spark.createDataFrame([(t,) for t in texts], "body string").where(~is_json("body")).count() == 0


def test_seasons_of_any_length_are_counted(spark):
    day = datetime(2025, 1, 1, tzinfo=timezone.utc)
    # Titles made up for this test: one season written in two ways, and one of 40 digits.
    titles = ["Show: Season 1: A", "Show: Season 01: B", f"Show: Season {'9' * 40}: C", "Show: Season 0: D"]
    rows = spark.createDataFrame([(t, "01/02/2024", day) for t in titles], schemas.WATCH_LOG)
    assert [tuple(r) for r in series_views_by_show(rows).collect()] == [("Show", 4, 3, 4, 1)]


def test_wide_spaces_around_titles_are_removed(spark):
    assert spark.sql("select '  Film　' t").select(normal_title("t")).first()[0] == "film"


def test_a_failing_look_up_leaves_the_others(spark):
    def fetch(key):
        if "bad" in key.lower():
            raise TimeoutError(key)
        return 200, "{}"

    found = FetchingCatalogue(fetch, 2).search(spark.createDataFrame([("Good",), ("Bad",)], "title string")).collect()
    assert {(r.query_title, r.status_code) for r in found} == {("Good", 200), ("Bad", None)}


def test_every_missing_flow_is_seeded(spark, tmp_path):
    from reelhouse.sources.warehouse import Warehouse

    warehouse, now = Warehouse(spark, str(tmp_path / "w")), datetime(2025, 1, 1, tzinfo=timezone.utc)
    warehouse.init(now, ("transform",))
    warehouse.init(now)
    assert {r.flow_name for r in warehouse.marks().collect()} == {"ingest", "transform"}
