"""Laws of the jobs that change earlier loads: a second run changes nothing, and a run stopped at
any write ends in the same rows once it is repeated. All titles and responses are made up."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.joins import union_batches
from reelhouse.plans import corrections, history, ingest, loads
from reelhouse.plans.catalogue import resolvable_null_movies
from reelhouse.sources.catalogue import StoredResponses
from reelhouse.sources.warehouse import Warehouse

UTC = timezone.utc
MARK = datetime(2025, 1, 1, tzinfo=UTC)
RUN = datetime(2025, 1, 10, tzinfo=UTC)


class Stopping(Warehouse):
    """A warehouse whose n-th write fails."""

    writes_left = None

    def _write_load(self, *args):
        if self.writes_left is not None:
            self.writes_left -= 1
            if self.writes_left < 0:
                raise KeyboardInterrupt
        super()._write_load(*args)


def candidate(id, title, votes, genres, released="2001-02-03"):
    return {"id": id, "title": title, "vote_count": votes, "vote_average": 6.0, "genre_ids": genres, "release_date": released}


RESPONSES = {"Stuck": [candidate(7, "Other name", 5, [18, 18, None, 35])], "Known": [candidate(8, "Known", 9, [18]), candidate(9, "Known", 2, [27])],
             "New": [candidate(10, "New", 3, [35], "soon")], "Empty": []}
EXPORT = [("Stuck", "05/02/2024", MARK - timedelta(days=2)), ("Stuck", "05/02/2024", MARK), ("Stuck", "6/2/2024", MARK),
          ("Known", "07/02/2024", MARK), ("New", "08/02/2024", MARK + timedelta(days=1)), ("New", "08-03-2024", MARK + timedelta(days=1)),
          ("Empty", "09/02/2024", MARK + timedelta(days=1)), (None, None, MARK)]


def lookups(spark):
    rows = [(i, t, 200, json.dumps({"results": r}), RUN) for i, (t, r) in enumerate(RESPONSES.items())]
    return spark.createDataFrame(rows, schemas.TITLE_LOOKUPS)


def warehouse(spark, path, movies=((None, "Stuck"), (None, "Stuck"), (9, "Known"))):
    dims = [(i, t, None, None, None, MARK) for i, t in movies]
    genres = spark.createDataFrame([(18, "Drama", MARK), (35, "Comedy", MARK)], schemas.RAW_GENRE)
    return Stopping(spark, str(path), base={
        "raw_movie": spark.createDataFrame(EXPORT, schemas.WATCH_LOG),
        "raw_genre_details": genres,
        "dim_movie": spark.createDataFrame(dims, schemas.KNOWN_MOVIES),
        "bridge_movie_genre": spark.createDataFrame([(9, 27, MARK)], schemas.KNOWN_LINKS),
        "cfg_flow_manager": spark.createDataFrame([(f, MARK, MARK) for f in ("ingest", "transform")], schemas.FLOW_MARKS)})


def content(wh, *tables):
    return {t: sorted(map(str, wh.read(t).drop("insert_timestamp").collect())) for t in tables}


MODEL = ("dim_movie", "bridge_movie_genre", "fct_streaming")


def test_a_repair_stopped_anywhere_ends_in_the_same_rows(spark, tmp_path):
    results = []
    for stop in (None, 1, 2, 3):  # after the list of repairs, the facts, the bridge
        wh = warehouse(spark, tmp_path / f"wh{stop}")
        loads.load_fact(wh, RUN, mark=F.lit(loads.EARLIEST))
        wh.writes_left = stop
        if stop:
            with pytest.raises(KeyboardInterrupt):
                corrections.repair_unmatched_titles(wh, lookups(spark), RUN)
            wh.writes_left = None
        repaired = corrections.repair_unmatched_titles(wh, lookups(spark), RUN)
        assert [tuple(r) for r in repaired.collect()] == [("Stuck", 7, 0, datetime(2001, 2, 3), 6.0, 5, [18, 35], 2, 2)]
        results.append(content(wh, *MODEL))
    assert all(r == results[0] for r in results)
    assert resolvable_null_movies(wh.read("dim_movie"), lookups(spark)).isEmpty()
    assert corrections.repair_unmatched_titles(wh, lookups(spark), RUN + timedelta(days=1)).isEmpty()
    assert content(wh, *MODEL) == results[0]
    assert wh.read("fct_streaming").where("title = 'Stuck' and id_movie = 7").count() == 2


def test_wrong_picks_are_corrected_once(spark, tmp_path):
    wh = warehouse(spark, tmp_path, [(9, "Known"), (8, "Known"), (None, "Stuck")])
    loads.load_fact(wh, RUN, mark=F.lit(loads.EARLIEST))
    corrected = corrections.correct_movie_picks(wh, lookups(spark), RUN)
    assert [(r.title, r.id_movie, r.n_replaced, r.n_links, r.n_facts) for r in corrected.collect()] == [("Known", 8, 1, 1, 1)]
    assert [r.id_movie for r in wh.read("fct_streaming").where("title = 'Known'").collect()] == [8]
    assert corrections.correct_movie_picks(wh, lookups(spark), RUN + timedelta(days=1)).isEmpty()


def test_a_withdrawn_load_can_be_loaded_again(spark, tmp_path):
    wh = loads.rebuild_from_scratch(warehouse(spark, tmp_path / "old"), str(tmp_path / "new"), RUN)
    before = content(wh, "fct_streaming", "raw_movie")
    history.withdraw_load(wh, RUN)  # no such load
    assert content(wh, "fct_streaming", "raw_movie") == before
    for _ in range(2):
        left = history.withdraw_load(wh, MARK)
        assert sorted((r.title, r.streaming_date.day) for r in left.collect()) == [("Empty", 9), ("New", 8), ("Stuck", 5)]
    again = [r for r in EXPORT if r[2] == MARK]
    wh.append("raw_movie", spark.createDataFrame(again, schemas.WATCH_LOG), "again")
    loads.load_fact(wh, RUN + timedelta(days=1), mark=F.lit(MARK))
    assert content(wh, "fct_streaming", "raw_movie") == before


def test_compacting_keeps_pairs_and_unprocessed_rows(spark, tmp_path):
    wh = warehouse(spark, tmp_path)
    old = [("A", None, MARK - timedelta(days=d)) for d in (1, 2, 3)] + [("B", "1/1/2024", MARK - timedelta(days=1))]
    new = [("A", None, MARK), ("A", None, MARK)]
    wh.base["raw_movie"] = spark.createDataFrame(old + new, schemas.WATCH_LOG)
    for _ in range(2):
        rows = [(r.title, r.date, r.insert_timestamp.astimezone(UTC)) for r in history.compact_raw_history(wh).collect()]
        assert sorted(rows, key=str) == sorted([old[2], old[3], *new], key=str)
    wh.base["cfg_flow_manager"] = spark.createDataFrame([("ingest", MARK, MARK), ("transform", None, MARK)], schemas.FLOW_MARKS)
    assert history.compact_raw_history(wh).count() == 4


def test_a_daily_refresh_stopped_anywhere_ends_in_the_same_rows(spark, tmp_path):
    views = []
    for stop in (None, 2, 5, 9):  # within the look-ups, within the transform, before its watermark
        wh = warehouse(spark, tmp_path / f"wh{stop}")
        wh.writes_left = stop
        if stop:
            with pytest.raises(KeyboardInterrupt):
                ingest.run_daily_refresh(wh, StoredResponses(lookups(spark)), RUN)
            wh.writes_left = None
        for _ in range(1 if stop else 2):
            views.append(sorted(map(str, ingest.run_daily_refresh(wh, StoredResponses(lookups(spark)), RUN).collect())))
    assert all(v == views[0] for v in views)
    assert sum("genre='Comedy', flag_movie_detail=False" in row for row in views[0]) == 1  # the title found today


def test_look_ups_read_the_export_and_parse_the_responses_once(spark, tmp_path):
    found = {"New": [candidate(10, "New", 3, [35, 35])], "Unvoted": [candidate(11, "Unvoted", 0, [18]) | {"vote_average": 0}],
             "Bare": [candidate(12, "Bare", 4, [])], "Listless": [candidate(13, "Listless", 4, None)]}
    calls = [(i, t, 200, json.dumps({"results": r}), RUN) for i, (t, r) in enumerate(found.items())]
    calls += [(8, "Broken", 200, "{", RUN), (9, "Broken", 500, None, RUN)]
    titles = [*found, "New", "Broken", "Unknown", "", None, "Known"]
    plans = {}

    class Recording(Stopping):
        def append(self, table, df, load):
            plans[table] = df._jdf.queryExecution().executedPlan().toString()
            super().append(table, df, load)

    wh = Recording(spark, str(tmp_path), base=warehouse(spark, tmp_path).base)
    wh.base["raw_movie"] = spark.createDataFrame([(t, None, MARK) for t in titles], schemas.WATCH_LOG)
    ingest.look_up_new_titles(wh, StoredResponses(spark.createDataFrame(calls, schemas.TITLE_LOOKUPS)), RUN, "today")
    assert [(r.title, r.genre_ids) for r in wh.own("raw_movie_details").collect()] == [("New", "35")] * 2
    assert {(r.title, r.reason, r.n_calls) for r in wh.own("failed_lookups").collect()} == {
        ("Unvoted", "no_match", 1), ("Bare", "no_genres", 1), ("Listless", "no_genres", 1), ("Broken", "error", 2),
        ("Unknown", "not_searched", 0), ("", "not_searched", 0)}
    for table in ("raw_movie_details", "failed_lookups"):
        assert "Scan ExistingRDD" not in plans[table] and "from_json" not in plans[table]


def test_recovered_dates_leave_the_quarantine(spark, tmp_path):
    wh = warehouse(spark, tmp_path)
    loads.load_fact(wh, RUN, mark=F.lit(loads.EARLIEST))
    later = RUN + timedelta(days=1)
    assert [(r.title, r.streaming_date) for r in corrections.recover_quarantined_dates(wh, later).collect()] == [("New", datetime(2024, 3, 8))]
    before = content(wh, "fct_streaming", "quarantine_streaming")
    corrections.recover_quarantined_dates(wh, later)
    corrections.recover_quarantined_dates(wh, later + timedelta(days=1))
    assert content(wh, "fct_streaming", "quarantine_streaming") == before
    assert wh.read("quarantine_streaming").isEmpty()


def test_spellings_become_one_while_other_facts_are_read_once(spark, tmp_path):
    day = [datetime(2024, 2, d) for d in (1, 2, 3)]
    rows = [("Heat", day[0], None), ("Heat", day[1], None), ("Heat", day[1], None), (" heat", day[1], 5), ("HEAT", None, 6),
            ("Up", day[0], 7), ("Up", day[0], 7), ("Up", None, None), (None, day[2], None), (None, day[2], None)]
    facts = spark.createDataFrame([(1, *row, MARK) for row in rows], schemas.WAREHOUSE["fct_streaming"])
    plans = []

    class Recording(Warehouse):
        def rewrite(self, table, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            super().rewrite(table, df)

    wh = Recording(spark, str(tmp_path), base={"fct_streaming": facts})
    unified = [("Heat", d, i) for d in (None, *day[:2]) for i in (5, 6)]
    for _ in range(2):  # the second run finds no spellings
        left = [(r.title, r.streaming_date, r.id_movie) for r in corrections.unify_title_variants(wh).collect()]
        assert sorted(left, key=str) == sorted(unified + rows[5:], key=str)
    assert plans[0].count("Scan ExistingRDD") == 1


def test_batches_stack_by_name(spark):
    like = spark.createDataFrame([], "a int, b string, c double")
    assert union_batches([], like).columns == ["a", "b", "c"] and union_batches([], like).isEmpty()
    batches = [spark.createDataFrame([("x", 1)], "b string, a int"), spark.createDataFrame([(2.0,)] * 2, "c double"),
               spark.createDataFrame([(3, "y", 4.0)], "a int, b string, c double")]
    for order in (batches, batches[::-1]):
        rows = sorted(map(tuple, union_batches(order, like).collect()), key=str)
        assert rows == sorted([(1, "x", None), (None, None, 2.0), (None, None, 2.0), (3, "y", 4.0)], key=str)
