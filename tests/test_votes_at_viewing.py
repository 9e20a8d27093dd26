"""A viewing shows the votes known at the end of its day. All movies are made up."""

from datetime import datetime, timezone

from reelhouse import schemas
from reelhouse.plans.dimensions import votes_at_viewing


def stamp(day, hour=0):
    return datetime(2025, 1, day, hour, tzinfo=timezone.utc)


def test_snapshot_of_the_day(spark):
    snapshots = [(1, "a", None, 5.0, votes, at) for votes, at in ((10, stamp(3, 9)), (11, stamp(3, 9)), (12, stamp(3, 23)), (20, stamp(5)), (20, stamp(5)), (99, None))]
    snapshots.append((2, "b", None, 6.0, 7, None))
    days = [(1, d) for d in (1, 2, 3, 4, 5, 6)] + [(2, 1), (None, 1), (3, 1)]
    facts = [(0, "t", datetime(2025, 1, d), m) for m, d in days]
    got = votes_at_viewing(spark.createDataFrame(facts, schemas.FACT_COLS), spark.createDataFrame(snapshots * 2, schemas.KNOWN_MOVIES))
    votes = {(r.id_movie, r.streaming_date.day): r.vote_count for r in got.collect()}
    # Before the first load: its best row. On a day with several loads: the last.
    assert votes == {(1, 1): 11, (1, 2): 11, (1, 3): 12, (1, 4): 12, (1, 5): 20, (1, 6): 20, (2, 1): 7, (None, 1): None, (3, 1): None}
