"""The landing zone keeps text exactly through a CSV round trip."""

import tempfile
from datetime import datetime, timezone

from reelhouse import schemas
from reelhouse.sources.landing import land_snapshot, read_history, scan_landing, snapshot_name

# Export lines invented for this test, covering every awkward shape of the text.
AWKWARD = [
    ("Blue Door", "05/02/2023"), (None, "05/02/2023"), ("Blue Door", None), ("", ""), (" ", "NA"),
    ("NA", "null"), ("null", " 12/06/2024 "), ('say "hi", ok', "1;2"), ("  two  spaces ", "x"),
    ("Die Straße, nach Süden", "3/5/2024"), ("雨の日", "01/01/2025"), ("back\\slash", "q"),
    ("line\nbreak", "z"), ("a;b", ""), ("L’isola", "07/02/2023"), ("Blue Door", "05/02/2023"),
]


def test_round_trip_keeps_every_value(spark):
    root = tempfile.mkdtemp(prefix="reelhouse-landing-")
    run = datetime(2025, 1, 10, 12, 30, 5, tzinfo=timezone.utc)
    df = spark.createDataFrame(AWKWARD, schemas.EXPORT).repartition(3)
    path = land_snapshot(df, root, "history", run)
    assert ":" not in path.rsplit("/", 1)[-1] and path.endswith(snapshot_name(run))
    land_snapshot(df.limit(2), root, "history", datetime(2025, 1, 11, tzinfo=timezone.utc))
    back = sorted(map(tuple, scan_landing(spark, f"{root}/history").collect()), key=str)
    assert back == sorted(AWKWARD + AWKWARD[:0] + [tuple(r) for r in df.limit(2).collect()], key=str)


def test_only_files_with_line_breaks_are_read_whole(spark, tmp_path):
    # Export lines made up for this test: one file holds a line break, the other is cut into many parts.
    (tmp_path / "a.csv").write_text('Title,Date\n"x\ny","1/2/2024"\n')
    (tmp_path / "b.csv").write_text('date,other,TITLE\r\n' + "".join(f'{i},"q ""{i}"", r",t{i}\r\n' for i in range(20000)))
    (tmp_path / "empty.csv").write_text("")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_history(spark, [f"{tmp_path}/{n}.csv" for n in ("a", "b", "empty")])
        assert rows.rdd.getNumPartitions() > 20
        got = sorted(map(tuple, rows.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted([("x\ny", "1/2/2024")] + [(f"t{i}", str(i)) for i in range(20000)])
