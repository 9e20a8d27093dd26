"""Candidate picks agree with a plain-Python statement of the rules on random responses."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse import schemas
from reelhouse.functions.catalogue import parse_search_results, pick_last_voted, pick_most_voted

candidate = st.fixed_dictionaries(
    {"id": st.integers(1, 50)},
    optional={"vote_count": st.one_of(st.none(), st.integers(0, 3)),
              "vote_average": st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 7.5])),
              "genre_ids": st.lists(st.integers(100, 105), max_size=3)})


def voted(c):
    n, a = c.get("vote_count"), c.get("vote_average")
    return n is not None and (n > 0 or (n == 0 and a is not None and a > 0))


def last_voted(cands):
    picks = [c for c in cands if voted(c)]
    return picks[-1]["id"] if picks else None


def most_voted(cands):
    best = None
    for c in cands:
        if not voted(c):
            continue
        key = (c["vote_count"], -1e9 if c.get("vote_average") is None else c["vote_average"])
        if best is None or key > best[0]:
            best = (key, c["id"])
    return best[1] if best else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(candidate, max_size=6), min_size=1, max_size=8))
def test_picks_match_python_model(spark, responses):
    bodies = [(i, json.dumps({"page": 1, "results": r})) for i, r in enumerate(responses)]
    df = spark.createDataFrame(bodies, "i int, body string").withColumn("results", parse_search_results("body"))
    got = {r.i: (r.last, r.most) for r in df.select(
        "i", pick_last_voted("results")["id"].alias("last"), pick_most_voted("results")["id"].alias("most")).collect()}
    assert got == {i: (last_voted(r), most_voted(r)) for i, r in enumerate(responses)}


def test_unparseable_bodies_have_no_results(spark):
    bodies = ['{"page": 1, "results": [{"id": 1', "<html>oops</html>", "{}", None, '{"results": []}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.r for r in df.select(parse_search_results("body").alias("r")).collect()]
    assert got[:4] == [None, None, None, None] and got[4] == []
    assert schemas.SEARCH_BODY["results"].dataType.elementType["genre_ids"].dataType.elementType.typeName() == "long"
