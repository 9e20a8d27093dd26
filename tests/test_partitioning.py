"""Results do not depend on how the data is partitioned or how many shuffle partitions
a session uses."""

import pytest

from reelhouse.jobs import model, quality, reports
from tests import support

JOBS = [model.most_watched_genres, model.views_per_week, reports.genre_pairs, reports.top_titles_per_month,
        reports.viewing_streaks, quality.repeated_export_rows]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_any_shuffle_partitioning(spark, job):
    folder = support.tables_folder("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(support.spark_rows(job(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
