"""A ten-row viewing history, invented for this test, through ingest, transform and the
dashboard reports, against results worked out by hand."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.plans import ingest, loads, model, reports
from reelhouse.sources.catalogue import StoredResponses
from reelhouse.sources.warehouse import Warehouse

UTC = dt.timezone.utc
SEED = dt.datetime(2025, 1, 1, tzinfo=UTC)
INGEST_RUN = dt.datetime(2025, 1, 2, tzinfo=UTC)
TRANSFORM_RUN = dt.datetime(2025, 1, 3, tzinfo=UTC)

HISTORY = [
    ("Blue Door", "05/02/2023"), ("Blue Door", "05/02/2023"), ("Blue Door", "06/02/2023"),
    ("Salt, Iron & Rain", "06/02/2023"), ("L’isola", "07/02/2023"), ("Quiet Field", "07/02/2023"),
    ("Harbor: Limited Series: Episode 1", "08/02/2023"), ("Harbor Two: limited serie", "08/02/2023"),
    ("Tides: Season 1: Pilot", "09/02/2023"), (" ", "09/02/2023"),
]


def cand(id_, title, votes, avg, release, genres):
    return {"id": id_, "title": title, "vote_count": votes, "vote_average": avg,
            "release_date": release, "genre_ids": genres}


RESPONSES = [
    ("Blue Door", 200, {"results": [cand(1, "Blue Door", 900, 8.0, "1999-03-01", [18]),
                                    cand(2, "Blue Door", 3, 5.0, "2015-07-09", [18, 35]),
                                    cand(3, "Blue Door", 0, 0.0, "2022-01-01", [35])]}),
    ("Salt, Iron & Rain", 200, {"results": [cand(4, "Salt, Iron & Rain", 0, 6.0, "", [18, 99])]}),
    ("L’isola", 200, {"results": [cand(5, "The Island", 40, 7.0, "2003-05-05", [35])]}),
    ("Quiet Field", 200, {"results": [cand(6, "Quiet Field", 10, 6.5, "2010-10-10", [])]}),
    ("Tides: Season 1: Pilot", 200, {"results": []}),
    (" ", 500, {}),
]
GENRES = {"genres": [{"id": 18, "name": "Drama"}, {"id": 35, "name": "Comedy"}, {"id": 27, "name": "Horror"}]}


@pytest.fixture(scope="module")
def loaded(spark):
    root = tempfile.mkdtemp(prefix="reelhouse-golden-")
    marks = spark.createDataFrame([("ingest", SEED, SEED), ("transform", SEED, SEED)], schemas.FLOW_MARKS)
    wh = Warehouse(spark, f"{root}/wh", base={"cfg_flow_manager": marks})
    export = spark.createDataFrame(HISTORY, schemas.EXPORT)
    answers = spark.createDataFrame(
        [(i, t, s, json.dumps(b), INGEST_RUN) for i, (t, s, b) in enumerate(RESPONSES)], schemas.TITLE_LOOKUPS)
    genre_answer = spark.createDataFrame([(1, INGEST_RUN, 200, json.dumps(GENRES))], schemas.GENRE_LISTS)
    counts = ingest.run_ingest(wh, export, StoredResponses(answers), genre_answer, INGEST_RUN,
                               f"{root}/files", f"{root}/checkpoints")
    transform = loads.run_transform(wh, TRANSFORM_RUN)
    return wh, root, counts, transform, (export, answers, genre_answer)


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_ingest_counts(loaded):
    wh, _, counts, _, _ = loaded
    assert as_dict(counts) == {"raw_movie": 10, "raw_movie_details": 5, "raw_genre_details": 3}
    reasons = {r.title: (r.reason, r.n_calls) for r in wh.read("failed_lookups").collect()}
    assert reasons == {"Quiet Field": ("no_genres", 1), "Tides: Season 1: Pilot": ("no_match", 1),
                       " ": ("error", 1)}


def test_ingest_watermark_moved_last(loaded):
    wh = loaded[0]
    marks = {r[0]: r[1] for r in wh.marks().groupBy("flow_name").agg(F.max("last_value")).collect()}
    naive = {k: v.replace(tzinfo=None) for k, v in marks.items()}
    assert naive["ingest"] == (INGEST_RUN + dt.timedelta(microseconds=1)).replace(tzinfo=None)
    assert naive["transform"] == (TRANSFORM_RUN + dt.timedelta(microseconds=1)).replace(tzinfo=None)


def test_model_tables(loaded):
    wh, _, _, transform, _ = loaded
    assert as_dict(transform) == {"dim_movie": 6, "dim_genre": 3, "bridge_movie_genre": 5, "fct_streaming": 7}
    ids = sorted((r.id_movie for r in wh.read("dim_movie").collect()), key=lambda x: (x is not None, x))
    assert ids == [None, None, None, None, 2, 4]
    assert sorted(map(tuple, wh.read("bridge_movie_genre").select("id_movie", "id_genre").collect())) == [
        (2, 18), (2, 35), (4, 18), (4, 99), (5, 35)]
    facts = wh.read("fct_streaming").collect()
    assert len(facts) == 7 and sum(f.id_movie is not None for f in facts) == 3


def test_serving_view_and_reports(loaded):
    wh = loaded[0]
    fact, movies, bridge, genres = (wh.read(t) for t in ("fct_streaming", "dim_movie", "bridge_movie_genre", "dim_genre"))
    view = model.serving_view(fact, movies, bridge, genres).collect()
    assert len(view) == 10
    assert sum(r.flag_movie_detail for r in view) == 4 and sum(r.genre is None for r in view) == 5
    gv = reports.genre_viewings(fact, bridge, genres)
    assert [tuple(r) for r in reports.most_watched_genres(gv).collect()] == [("Drama", 3), ("Comedy", 2)]
    assert sorted(tuple(r) for r in reports.views_per_week(fact).collect()) == [
        (dt.date(2023, 1, 30), 1, 1, 1), (dt.date(2023, 2, 6), 6, 2, 3)]
    assert sorted(tuple(r) for r in reports.most_engaged_genres(gv).collect()) == [
        ("Comedy", 2, 1, 2), ("Drama", 2, 2, 1)]


def test_second_load_changes_nothing(spark, loaded):
    wh, root, _, _, (export, answers, genre_answer) = loaded
    before = {t: sorted(map(str, wh.read(t).drop("insert_timestamp").distinct().collect()))
              for t in ("dim_movie", "dim_genre", "bridge_movie_genre", "fct_streaming")}
    later = INGEST_RUN + dt.timedelta(days=2)
    ingest.run_ingest(wh, export, StoredResponses(answers), genre_answer, later, f"{root}/files", f"{root}/checkpoints")
    again = loads.run_transform(wh, later + dt.timedelta(hours=1))
    assert as_dict(again) == {"dim_movie": 0, "dim_genre": 0, "bridge_movie_genre": 0, "fct_streaming": 0}
    after = {t: sorted(map(str, wh.read(t).drop("insert_timestamp").distinct().collect())) for t in before}
    assert after == before


def test_rerun_after_failure_appends_nothing_new(spark, loaded):
    wh = loaded[0]
    facts = sorted(map(str, wh.read("fct_streaming").collect()))
    movies = sorted(map(str, wh.read("dim_movie").collect()))
    # The same run again, from the watermark it started at (as after a crash before the
    # watermark moved), replaces its own loads with the same rows.
    loads.load_dim_movie(wh, TRANSFORM_RUN, mark=F.lit(SEED))
    loads.load_fact(wh, TRANSFORM_RUN, mark=F.lit(SEED))
    assert sorted(map(str, wh.read("fct_streaming").collect())) == facts
    assert sorted(map(str, wh.read("dim_movie").collect())) == movies


def test_repeating_a_finished_run_adds_nothing(loaded):
    wh = loaded[0]
    before = sorted(map(str, wh.read("fct_streaming").collect()))
    again = loads.run_transform(wh, TRANSFORM_RUN)
    assert as_dict(again) == {"dim_movie": 0, "dim_genre": 0, "bridge_movie_genre": 0, "fct_streaming": 0}
    assert sorted(map(str, wh.read("fct_streaming").collect())) == before
    with pytest.raises(RuntimeError):
        loads.load_fact(wh, TRANSFORM_RUN)
