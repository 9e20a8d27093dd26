"""Approximate aggregates against exact answers on skewed invented data."""

from pyspark.sql import functions as F

from reelhouse.operators.sketches import approx_distinct, heavy_hitters, quantiles


def skewed(spark, n=200_000):
    # One key takes a third of the rows, a few take 1-3 percent, the rest are rare.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 50 == 1, F.lit("warm-a"))
        .when(F.col("id") % 70 == 2, F.lit("warm-b"))
        .when(F.col("id") % 150 == 4, F.lit("edge"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 9973).cast("string"))).alias("title"),
        (F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 1000).cast("double").alias("v"))


def test_heavy_hitters_find_every_heavy_key(spark):
    df = skewed(spark).repartition(8)
    total = df.count()
    exact = {r.title: r.n / total for r in df.groupBy("title").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.title: r.est_share for r in heavy_hitters(df, "title", 0.01).collect()}
    for t, share in exact.items():
        if share >= 0.01:
            assert t in got and abs(got[t] - share) <= 0.1 * share
        if share < 0.005:
            assert t not in got


def test_distinct_estimate_close(spark):
    df = skewed(spark)
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.count_distinct("title").alias("n")).collect()}
    est = {r.g: r.est for r in approx_distinct(df, ["g"], "title").collect()}
    assert est.keys() == exact.keys()
    for g, n in exact.items():
        assert abs(est[g] - n) <= max(1, 0.05 * n)


def test_quantiles_are_data_values_with_small_rank_error(spark):
    df = skewed(spark, 50_000)
    q = {r.g: (r.n, r.q) for r in quantiles(df, ["g"], "v", [0.5, 0.9]).collect()}
    values = {}
    for r in df.select("g", "v").collect():
        values.setdefault(r.g, []).append(r.v)
    for g, vs in values.items():
        n, (p50, p90) = q[g]
        assert n == len(vs)
        for target, got in ((0.5, p50), (0.9, p90)):
            assert got in vs
            below = sum(v <= got for v in vs) / n
            strictly = sum(v < got for v in vs) / n
            assert strictly - 0.01 <= target <= below + 0.01
