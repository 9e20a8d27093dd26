"""The approximate jobs meet their error bounds on the sample tables, against exact
answers computed by DuckDB."""

from reelhouse.jobs import model, reports
from tests import support

VIEW_ROWS = """
SELECT title, CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                        THEN try_strptime(date, '%d/%m/%Y') END AS DATE) AS day
FROM watch_log WHERE title IS NOT NULL AND NOT contains(upper(title), 'LIMITED SERIE')
"""


def test_distinct_titles_per_week(spark, sf001):
    got = {r.week_start: r.est_titles for r in reports.approx_distinct_titles_per_week(spark, sf001).collect()}
    exact = dict(support.duck(sf001).execute(
        f"SELECT CAST(date_trunc('week', day) AS DATE), count(DISTINCT title) FROM ({VIEW_ROWS}) "
        "WHERE day IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for week, n in exact.items():
        assert abs(got[week] - n) <= (1 if n <= 100 else 0.05 * n)


def test_heavy_titles(spark, sf001):
    got = {r.title: r.est_share for r in reports.approx_heavy_titles(spark, sf001).collect()}
    shares = dict(support.duck(sf001).execute(
        "SELECT title, count(*) / (SELECT count(title) FROM watch_log) FROM watch_log "
        "WHERE title IS NOT NULL GROUP BY title").fetchall())
    for title, share in shares.items():
        if share >= 0.01:
            assert title in got
        if share < 0.005:
            assert title not in got
    for title, est in got.items():
        assert abs(est - shares[title]) <= 0.1 * shares[title]


def test_vote_quantiles(spark, sf001):
    view = model.serving_view(spark, sf001).where("genre IS NOT NULL AND vote_average IS NOT NULL")
    values = {}
    for r in view.select("genre", "vote_average").collect():
        values.setdefault(r.genre, []).append(r.vote_average)
    for r in model.approx_vote_quantiles(spark, sf001).collect():
        vs = values[r.genre]
        assert r.n == len(vs)
        for target, q in ((0.5, r.p50), (0.9, r.p90)):
            assert q in vs
            below = sum(v < q for v in vs) / len(vs)
            at_most = sum(v <= q for v in vs) / len(vs)
            assert below - 0.01 <= target <= at_most + 0.01
