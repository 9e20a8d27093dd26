"""Landed files are loaded whatever their modification time."""

import os
import time
from datetime import datetime, timedelta, timezone

from reelhouse.sources.warehouse import Warehouse
from reelhouse.streaming.file_ingest import ingest_new_files

RUN = datetime(2025, 1, 10, tzinfo=timezone.utc)
DAY = 86400


def test_old_files_load_once_and_are_archived(spark, tmp_path):
    landing, archive = tmp_path / "landing", tmp_path / "archive"
    landing.mkdir()
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def run(day, ages):
        for name, age in ages.items():  # export lines made up for this test
            (landing / name).write_text(f'"Title","Date"\n"{name}","01/02/2024"\n')
            os.utime(landing / name, (time.time() - age * DAY,) * 2)
        ingest_new_files(wh, str(landing), str(archive), str(tmp_path / "ck"), RUN + timedelta(days=day))
        return sorted(r.title for r in wh.read("raw_movie").collect())

    assert run(0, {"new.csv": 0}) == ["new.csv"]
    assert run(1, {"yesterday.csv": 1, "last-year.csv": 365}) == ["last-year.csv", "new.csv", "yesterday.csv"]
    assert run(2, {}) == ["last-year.csv", "new.csv", "yesterday.csv"]
    assert list(landing.glob("*.csv")) == [] and len(list(archive.glob("*.csv"))) == 3
