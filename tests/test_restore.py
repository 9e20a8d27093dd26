"""A lost warehouse comes back from its archived files, wherever an earlier attempt stopped. All rows are made up."""

from datetime import datetime, timezone

import pytest

from reelhouse import schemas
from reelhouse.plans import loads
from reelhouse.plans.restore import restore_from_archive
from reelhouse.sources.landing import CSV_WRITE, land_snapshot, read_archive
from reelhouse.sources.warehouse import Warehouse
from tests.test_upkeep import Stopping

UTC = timezone.utc
EARLY, LATE, RUN = datetime(2024, 12, 30, 3, 0, 0, 250, UTC), datetime(2025, 1, 2, tzinfo=UTC), datetime(2025, 1, 10, tzinfo=UTC)
EXPORT = {EARLY: [("Blue Door", "05/02/2024"), ("Blue Door", "05/02/2024"), (None, ""), ("line\nbreak, \"x\"", "06/02/2024")],
          LATE: [("Blue Door", "05/02/2024"), (" ", "2024-02-05"), ("", None)]}


def detail(genre, overview):
    values = {"id": 7, "title": "Blue Door", "genre_ids": genre, "overview": overview, "vote_average": 6.1, "vote_count": 5, "release_date": "2001-02-03"}
    return tuple(values.get(name) for name, _ in schemas.DETAIL_FIELDS)


def archive(spark, root):
    """The three feeds, each load in a folder named by its time."""
    feeds = {"raw_movie": (schemas.EXPORT, EXPORT), "raw_movie_details": (schemas.struct(*schemas.DETAIL_FIELDS), {LATE: [detail("18", "two\nlines"), detail("35.0", None)]}),
             "raw_genre_details": (schemas.struct(*[(f.name, f.dataType) for f in schemas.RAW_GENRE][:2]), {EARLY: [(18, "Drama ")], LATE: [(35, None)]})}
    for table, (schema, batches) in feeds.items():
        for loaded, rows in batches.items():
            spark.createDataFrame(rows, schema).write.options(**CSV_WRITE).csv(f"{root}/{table}/{loaded:%Y%m%dT%H%M%S%f}")
    return {table: f"{root}/{table}" for table in feeds}


def content(df):
    return sorted(map(tuple, df.collect()), key=str)


def by_title(view):
    return sorted(map(tuple, view.collect()), key=lambda r: (r[2], str(r[6])))


def test_restore_after_a_stop_at_any_write(spark, tmp_path):
    archives = archive(spark, tmp_path / "archive")
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "archive").rglob("*.csv")}
    whole = Stopping(spark, str(tmp_path / "whole"))
    want = by_title(restore_from_archive(whole, archives, RUN))
    # The movie's viewing once per genre; the other title has no details, and unreadable dates are set aside.
    assert [(r[2], r[6], r[7]) for r in want] == [("Blue Door", "Drama ", False), ("Blue Door", None, False), ('line\nbreak, "x"', None, True)]
    assert whole.read("quarantine_streaming").count() == 2
    naive = [(t, d, s.replace(tzinfo=None)) for s, rows in EXPORT.items() for t, d in rows]
    assert content(whole.read("raw_movie")) == sorted(naive, key=str)
    assert by_title(restore_from_archive(whole, archives, RUN)) == want  # again

    for writes in (2, 7):
        wh = Stopping(spark, str(tmp_path / f"stopped-{writes}"))
        wh.writes_left = writes
        with pytest.raises(KeyboardInterrupt):
            restore_from_archive(wh, archives, RUN)
        assert not loads.is_finished(wh, loads.TRANSFORM, RUN)
        wh.writes_left = None
        assert by_title(restore_from_archive(wh, archives, RUN)) == want
        assert content(wh.read("raw_movie")) == sorted(naive, key=str)
    assert files == {p: p.stat().st_mtime_ns for p in (tmp_path / "archive").rglob("*.csv")}


def test_loading_everything_reads_titles_and_unreadable_rows_together(spark, tmp_path):
    rows = [("Blue Door", "05/02/2024", EARLY), ("Blue Door", "5/2/2024", LATE), ("Blue Door", "soon", EARLY), ("Blue Door", "soon", EARLY),
            ("Blue Door", "soon", LATE), ("Never dated", None, LATE), ("Never dated", None, LATE), ("", "31/02/2024", LATE),
            (None, None, LATE), ("A Limited Series", "soon", LATE)]
    readers = []

    class Recording(Warehouse):
        def note(self, table, df):
            if "Scan ExistingRDD[title#" in df._jdf.queryExecution().executedPlan().toString():
                readers.append(table)

        def append(self, table, df, load):
            self.note(table, df)
            super().append(table, df, load)

        def overwrite(self, table, df):
            self.note(table, df)
            super().overwrite(table, df)

    wh = Recording(spark, str(tmp_path), base={"raw_movie": spark.createDataFrame(rows, schemas.WATCH_LOG)})
    loads.load_all_rows(wh, RUN)
    assert content(wh.read("dim_movie").select("title", "id_movie")) == [("", None), ("Blue Door", None), ("Never dated", None)]
    assert content(wh.read("fct_streaming").select("title", "streaming_date")) == [("Blue Door", datetime(2024, 2, 5))]
    aside = [(t, d, s.replace(tzinfo=None), "bad_date" if d else "null_date") for t, d, s in rows[2:8]]
    assert content(wh.read("quarantine_streaming").select("title", "date", "insert_timestamp", "reason")) == sorted(aside, key=str)
    assert readers == ["stg_streaming"]


def test_load_time_comes_from_the_path(spark, tmp_path):
    rows = spark.createDataFrame([("a", "b")], schemas.EXPORT)
    land_snapshot(rows, str(tmp_path / "20200101T000000"), "history", RUN)
    assert [r.insert_timestamp for r in read_archive(spark, str(tmp_path), schemas.EXPORT).collect()] == [RUN.replace(tzinfo=None)]
    rows.write.options(**CSV_WRITE).csv(str(tmp_path / "undated"))
    with pytest.raises(Exception, match="no load time"):
        read_archive(spark, str(tmp_path), schemas.EXPORT).collect()
