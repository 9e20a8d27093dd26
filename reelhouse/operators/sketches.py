"""Frequent values, and approximate aggregates with bounded memory per task.

All are combined within each task first, so the cost is one scan and a shuffle of counts or
sketches, never of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct-count sketch: 2^14 HLL registers, about 0.8% relative standard error; small
# sets stay exact-or-nearly (the sketch keeps a list of coupons until it fills).
HLL_LG_K = 14


def approx_distinct(df: DataFrame, keys: list, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``value`` count per group, as ``est`` (double)."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double").alias("est"))


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values of ``column`` that hold at least ``min_share`` of its non-NULL rows: (value, est_share).

    The shares are exact. Each task counts before the shuffle, so a frequent value leaves it as one
    row, and counts that outgrow memory spill to disk."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / counts.agg(F.sum("n")).scalar()
    return counts.select(column, share.alias("est_share")).where(F.col("est_share") >= min_share)


def quantiles(df: DataFrame, keys: list, value: str, probs: list[float],
              accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles (values taken from the data) per group;
    rank error at most 1/accuracy. Columns ``n`` and ``q`` (array in ``probs`` order)."""
    return df.groupBy(*keys).agg(F.count(value).alias("n"),
                                 F.percentile_approx(value, probs, accuracy).alias("q"))
