"""Blocked Bloom filters as tables: find the rows that may have one of many keys, without a shuffle.

Each key sets bits in one 64-bit block, so a lookup reads one block. The filter grows with the number
of keys up to ``MOST_BLOCKS``, which bounds what is broadcast. Beyond that more rows pass that have no such
key; none that has one is ever held back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BLOCKS = 1 << 20  # of 64 bits; some 40 MB when broadcast with their numbers
HASHES = 5


def blocks_for(keys: int) -> int:
    """A power of two that gives each key 16 bits or more, or the most allowed."""
    return min(MOST_BLOCKS, 1 << max(10, (keys // 4).bit_length()))


def _mask(key: Column) -> Column:
    """The bits of a key in its block."""
    h = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(HASHES):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(h, 6 * i), F.lit(64)).cast("int")))
    return mask


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """``block, bits`` of all values of a column, at most ``blocks`` rows."""
    return keys.groupBy(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")).agg(F.bit_or(_mask(F.col(key))).alias("bits"))


def with_possible(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with a column ``possible``: whether the filter of ``keys``, which has the same column, passes it.
    False is certain."""
    blocks = blocks_for(keys.count())
    looked_up = (rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)))
                 .join(F.broadcast(bloom_filter(keys, key, blocks)), "block", "left"))
    passes = F.coalesce(F.col("bits").bitwiseAND(_mask(F.col(key))) == _mask(F.col(key)), F.lit(False))
    return looked_up.withColumn("possible", passes).drop("block", "bits")
