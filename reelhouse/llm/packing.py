"""Groups of any size packed into task-sized packs in which every pair of members meets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import stored


def packs(members: DataFrame, key: str, member: str, weight: str, limit: int) -> DataFrame:
    """``members`` with a column ``pack``: all rows of a pack fit one task, and any two rows
    with the same ``key`` share at least one pack.

    Groups up to ``limit`` in total ``weight`` are put together into packs of about that
    weight. A larger group is cut into blocks by a hash of ``member``, and each pair of
    blocks is a pack, so no task ever holds a whole large group. Groups of one row are left out.
    """
    sizes = stored(members.groupBy(key).agg(F.count("*").alias("_n"), F.sum(weight).alias("_w")).where("_n > 1"), "sizes")
    total = sizes.where(F.col("_w") <= limit).agg(F.sum("_w")).first()[0] or 0
    bins = max(1, -(-2 * total // limit))
    cut = members.join(sizes, key).withColumn("_blocks", F.ceil(F.col("_w") * 2 / F.lit(limit)).cast("int"))
    small = F.col("_w") <= limit
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    other = F.when(small, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (cut.withColumn("_own", own).withColumn("_other", F.explode(other))
            .withColumn("pack", F.when(small, F.pmod(F.xxhash64(key), F.lit(bins)))
                        .otherwise(F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))))
            .drop("_n", "_w", "_blocks", "_own", "_other"))
