"""Column functions on small invented rows, including the awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.functions.catalogue import parse_genre_id
from reelhouse.functions.dates import parse_release_date, parse_view_date, utc_day, week_start
from reelhouse.functions.keys import fact_key
from reelhouse.functions.text import (episode_season, episode_show, is_limited_series, normal_title,
                                      search_term, title_tokens)
from tests import support


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_view_dates_are_day_first_whole_text_real_days(spark):
    cases = {
        "05/02/2023": dt.datetime(2023, 2, 5), "3/5/2024": dt.datetime(2024, 5, 3),
        "29/02/2024": dt.datetime(2024, 2, 29), "31/02/2024": None, "15/13/2024": None,
        "00/00/0000": None, " 12/06/2024 ": None, "2024-05-03": None, "12-06-2024": None,
        "": None, None: None, "001/1/2024": None, "1/1/20245": None, "29/02/2023": None,
    }
    rows = one_col(spark, list(cases)).select("v", parse_view_date("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_release_dates(spark):
    cases = {"1999-03-01": dt.datetime(1999, 3, 1), "": None, None: None, "2023-02-30": None,
             "1999-3-1": None}
    rows = one_col(spark, list(cases)).select("v", parse_release_date("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_genre_ids_truncate_decimal_text(spark):
    cases = {"104": 104, "104.0": 104, "104.9": 104, "": None, None: None, "abc": None, "-3.5": -3}
    rows = one_col(spark, list(cases)).select("v", parse_genre_id("v").alias("g")).collect()
    assert {r.v: r.g for r in rows} == cases


def test_search_term_only_replaces_spaces(spark):
    titles = ["Salt, Iron & Rain", " ", "L’isola", "two  spaces ", "a+b"]
    rows = one_col(spark, titles).select("v", search_term("v").alias("s")).collect()
    for r in rows:
        assert len(r.s) == len(r.v)
        assert r.s == r.v.replace(" ", "+")
        if "+" not in r.v:
            assert r.s.replace("+", " ") == r.v


def test_tokens_keep_empty_pieces(spark):
    rows = one_col(spark, ["", " ", "a  b", "Tides: Season 1"]).select("v", title_tokens("v").alias("t")).collect()
    assert {r.v: list(r.t) for r in rows} == {
        "": [""], " ": ["", ""], "a  b": ["a", "", "b"], "Tides: Season 1": ["Tides:", "Season", "1"]}


def test_episode_titles(spark):
    cases = {
        "Harbor: Season 2: Pilot": ("Harbor", 2), "Harbor: Season 12": ("Harbor", 12),
        "A: B: Season 3: C: Season 4: D": ("A: B", 3), "Harbor: Season 2x": (None, None),
        "Harbor: season 2: x": (None, None), "Harbor: Season : x": (None, None),
        "Harbor: Season 2 ": (None, None), "X: Season 2x: Y: Season 5": ("X: Season 2x: Y", 5),
    }
    rows = one_col(spark, list(cases)).select("v", episode_show("v").alias("s"),
                                              episode_season("v").cast("int").alias("n")).collect()
    assert {r.v: (r.s, r.n) for r in rows} == cases


def test_limited_series_in_any_case(spark):
    rows = one_col(spark, ["Harbor: Limited Series: Episode 1", "x: limited serie", "Season", None]).select(
        "v", is_limited_series("v").alias("l")).collect()
    assert [r.l for r in rows] == [True, True, False, None]


def test_normal_title(spark):
    rows = one_col(spark, ["  Blue Door ", "BLUE DOOR", "Blue\tDoor"]).select(normal_title("v").alias("n")).collect()
    assert [r.n for r in rows] == ["blue door", "blue door", "blue\tdoor"]


def test_fact_key_is_stable_and_matches_duckdb(spark):
    pairs = [("Blue Door", dt.datetime(2023, 2, 5)), ("L’isola", dt.datetime(2023, 2, 7)),
             (" ", dt.datetime(2023, 2, 9)), ("Blue Door", None), (None, dt.datetime(2023, 2, 5))]
    df = spark.createDataFrame(pairs, "title string, d timestamp_ntz")
    a = df.select("title", "d", fact_key("title", "d").alias("k")).collect()
    b = df.repartition(3).select("title", "d", fact_key("title", "d").alias("k")).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    con = support.duck(support.tables_folder("sf0.001"))
    for r in a:
        if r.title is None or r.d is None:
            assert r.k is None
            continue
        u = con.execute("SELECT ('0x' || substr(md5(? || strftime(?::TIMESTAMP, '%Y-%m-%d %H:%M:%S')), 1, 16))::UBIGINT",
                        [r.title, r.d]).fetchone()[0]
        assert r.k == (u - 2 ** 64 if u >= 2 ** 63 else u)


def test_weeks_and_utc_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30), dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc))],
                               "d date, ts timestamp")
    r = df.select(week_start("d").alias("w"), week_start(F.lit(dt.date(2025, 1, 5))).alias("w2"),
                  utc_day("ts").alias("u")).first()
    assert r.w == dt.date(2024, 12, 30) and r.w2 == dt.date(2024, 12, 30) and r.u == dt.date(2025, 1, 1)
