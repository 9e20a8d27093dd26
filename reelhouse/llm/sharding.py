"""Shards of equal size whose groups stay together, by longest-processing-time scheduling.

Groups go to shards from the largest to the smallest, each to the shard with the least so
far, which a heap finds. One process can't place billions of groups that way. So only those of
at least one part in ``shards * RESOLUTION`` of all bytes, of which there can't be more than that, are
placed one by one. Smaller groups are first put together into as many bundles by their hash,
and the bundles are placed like groups.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.llm.storage import stored

RESOLUTION = 256
SLOT_BLOCKS = 512  # of a shard, numbered side by side
ROW_BYTES = 16  # a document's size besides its text


def least_loaded(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """A shard for every ``(key, size)``: the largest first, each to the shard with the least so
    far. Ties go to the smaller key and the smaller shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(sizes, key=lambda s: (-s[1], s[0])):
        load, shard = heap[0]
        placed[key] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Every row of ``documents(doc_id, text)`` with its shard and its slot in it.

    Returns ``doc_id, size, text_crc32, shard, slot``. ``size`` is the text's UTF-8 bytes plus
    ``ROW_BYTES``. Rows with equal texts share a shard, rows with a NULL text as well; a group larger than
    a shard's fair share has one for itself. Slots count from 0 without gaps; repeated rows have a slot each.
    """
    spark = documents.sparkSession
    rows = stored(documents.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64(F.sha2("text", 256)).alias("key")), "sizes")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    parts = shards * RESOLUTION
    large = groups.where(F.col("size") * parts >= total)
    bundles = groups.where(F.col("size") * parts < total).groupBy(F.pmod("key", F.lit(parts)).alias("key")).agg(F.sum("size").alias("size"))
    maps = []
    for name, items in (("own", large), ("bundled", bundles)):
        maps += [(name, r.key, r.size) for r in items.toLocalIterator()]  # up to ``parts`` rows each
    placed = least_loaded([((name, key), size) for name, key, size in maps], shards)
    table = {name: F.broadcast(spark.createDataFrame([(k, s) for (n, k), s in placed.items() if n == name], f"key long, {name} int")) for name in ("own", "bundled")}
    sharded = (rows.join(table["own"], "key", "left").withColumn("key", F.pmod("key", F.lit(parts))).join(table["bundled"], "key", "left")
               .withColumn("shard", F.coalesce("own", "bundled")).drop("own", "bundled", "key")
               .withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_BLOCKS))))
    counts = sharded.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = stored(counts.withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")).drop("n"), "slots")
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")) - 1
    return sharded.withColumn("inside", inside).join(F.broadcast(before), ["shard", "block"]).select(  # shards * SLOT_BLOCKS rows
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside")).cast("long").alias("slot"))
