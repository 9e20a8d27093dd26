"""Live catalogue lookups through a caller's fetch function: each distinct pending title
is searched once, with its spaces turned into '+', and the responses are stored before
they are parsed. The fetch function and its answers are invented for the test."""

import datetime as dt
import json
import tempfile

from reelhouse import schemas
from reelhouse.plans import ingest
from reelhouse.sources.catalogue import FetchingCatalogue
from reelhouse.sources.warehouse import Warehouse

UTC = dt.timezone.utc
SEED = dt.datetime(2025, 1, 1, tzinfo=UTC)
RUN = dt.datetime(2025, 1, 2, tzinfo=UTC)

ANSWERS = {
    "Blue+Door": (200, {"results": [{"id": 2, "title": "Blue Door", "vote_count": 3, "vote_average": 5.0,
                                     "genre_ids": [18, 35]}]}),
    "Salt,+Iron+&+Rain": (200, {"results": []}),
}


def fake_fetch(key):
    status, body = ANSWERS.get(key, (503, {"status_message": "try later"}))
    return status, json.dumps(body)


def test_each_title_is_fetched_once(spark):
    root = tempfile.mkdtemp(prefix="reelhouse-fetch-")
    marks = spark.createDataFrame([("ingest", SEED, SEED), ("transform", SEED, SEED)], schemas.FLOW_MARKS)
    wh = Warehouse(spark, f"{root}/wh", base={"cfg_flow_manager": marks})
    export = spark.createDataFrame([("Blue Door", "05/02/2023"), ("Blue Door", "06/02/2023"),
                                    ("Salt, Iron & Rain", "06/02/2023"), ("Quiet Field", "07/02/2023")],
                                   schemas.EXPORT)
    genres = spark.createDataFrame([(1, RUN, 200, json.dumps({"genres": [{"id": 18, "name": "Drama"}]}))],
                                   schemas.GENRE_LISTS)
    counts = {r[0]: r[1] for r in ingest.run_ingest(wh, export, FetchingCatalogue(fake_fetch, parallelism=2),
                                                   genres, RUN, f"{root}/files", f"{root}/ck").collect()}
    assert counts == {"raw_movie": 4, "raw_movie_details": 2, "raw_genre_details": 1}
    calls = wh.read("raw_search_responses").collect()
    assert sorted(c.query_title for c in calls) == ["Blue Door", "Quiet Field", "Salt, Iron & Rain"]
    failed = {r.title: r.reason for r in wh.read("failed_lookups").collect()}
    assert failed == {"Salt, Iron & Rain": "no_match", "Quiet Field": "error"}
