"""An ingest run that breaks off can be repeated, and every export line is loaded once."""

import datetime as dt
import json
import os
import tempfile

import pytest

from reelhouse import schemas
from reelhouse.plans import ingest
from reelhouse.sources.catalogue import StoredResponses
from reelhouse.sources.landing import land_snapshot, read_history
from reelhouse.sources.warehouse import Warehouse
from reelhouse.streaming.file_ingest import ingest_new_files

UTC = dt.timezone.utc
SEED = dt.datetime(2025, 1, 1, tzinfo=UTC)
RUN = dt.datetime(2025, 1, 2, tzinfo=UTC)

# Export lines invented for this test; one is repeated.
LINES = [("Blue Door", "05/02/2023"), ("Blue Door", "05/02/2023"), ("Quiet Field", "07/02/2023"), (None, "07/02/2023")]


def genre_answer(spark, status):
    return spark.createDataFrame([(1, RUN, status, json.dumps({"genres": [{"id": 18, "name": "Drama"}]}))], schemas.GENRE_LISTS)


def loaded(wh):
    return sorted(map(tuple, wh.read("raw_movie").select("title", "date").collect()), key=str)


@pytest.mark.parametrize("hours", [0, 5])
@pytest.mark.parametrize("broke_off", ["after landing", "after a failed genre call"])
def test_repeated_run_loads_each_line_once(spark, hours, broke_off):
    root = tempfile.mkdtemp(prefix="reelhouse-retry-")
    marks = spark.createDataFrame([("ingest", SEED, SEED)], schemas.FLOW_MARKS)
    wh = Warehouse(spark, f"{root}/wh", base={"cfg_flow_manager": marks})
    export = spark.createDataFrame(LINES, schemas.EXPORT)
    answers = StoredResponses(spark.createDataFrame([], schemas.TITLE_LOOKUPS))

    def run(status, at):
        return ingest.run_ingest(wh, export, answers, genre_answer(spark, status), at, f"{root}/files", f"{root}/ck")

    if broke_off == "after landing":
        land_snapshot(export, f"{root}/files/landing", "history", RUN)
    else:
        with pytest.raises(RuntimeError):
            run(503, RUN)
    run(200, RUN + dt.timedelta(hours=hours))
    assert loaded(wh) == sorted(LINES, key=str)


def test_files_with_spaces_in_their_names_are_archived(spark):
    root = tempfile.mkdtemp(prefix="reelhouse-names-")
    os.mkdir(f"{root}/landing")
    for name in ("viewing history (1).csv", "50% ü.csv"):
        with open(f"{root}/landing/{name}", "w", encoding="utf-8") as f:
            f.write("Title,Date\nBlue Door,05/02/2023\n")
    wh = Warehouse(spark, f"{root}/wh")
    ingest_new_files(wh, f"{root}/landing", f"{root}/archive", f"{root}/ck", RUN)
    assert loaded(wh) == [("Blue Door", "05/02/2023")] * 2
    assert [n for n in os.listdir(f"{root}/landing") if n.endswith(".csv")] == []
    assert {"viewing history (1).csv", "50% ü.csv"} <= set(os.listdir(f"{root}/archive"))


def test_columns_are_found_by_name_and_every_file_is_archived(spark):
    # Export files made up for this test.
    files = {"plain.csv": "Title,Date\nBlue Door,05/02/2023\n", "turned [1].csv": '\ufeffDate,"Title"\r\n06/02/2023,"Quiet, Field"\r\n',
             "wide.csv": "Profile,title,Country,DATE\nA,Blue Door,NO,07/02/2023\n", "header.csv": "Title,Date\n"}
    root = tempfile.mkdtemp(prefix="reelhouse-headers-")
    os.mkdir(f"{root}/landing")
    for name, text in files.items():
        with open(f"{root}/landing/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    wh = Warehouse(spark, f"{root}/wh")
    for _ in range(2):
        ingest_new_files(wh, f"{root}/landing", f"{root}/archive", f"{root}/ck", RUN)
        assert loaded(wh) == [("Blue Door", "05/02/2023"), ("Blue Door", "07/02/2023"), ("Quiet, Field", "06/02/2023")]
        assert {n for n in os.listdir(f"{root}/archive") if n.endswith("csv")} == set(files)


def test_a_header_without_a_title_is_an_error(spark, tmp_path):
    (tmp_path / "other.csv").write_text("Name,Date\nBlue Door,05/02/2023\n")  # made up
    with pytest.raises(ValueError, match="Name,Date"):
        read_history(spark, [str(tmp_path / "other.csv")])
