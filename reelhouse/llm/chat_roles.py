"""Dialogues of several people as training examples: one for each participant's point of view.

In each example one participant is the assistant and the others are users named after
themselves; the model learns from the assistant's words alone. System messages stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import stored

SYSTEM = "system"
UNNAMED = "unknown"
TURNS_PER_PART = 512  # turn numbers, and messages, in one example; a longer dialogue goes on in further parts
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which the template's markers are spelt apart, so that no message can end itself."""
    text = F.coalesce(text, F.lit(""))
    for marker in (OPEN, CLOSE):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("<|", "< |")))
    return text


def _name(speaker: Column) -> Column:
    """A speaker's name as one word of letters, digits, ``_`` and ``-``. A name that had to be changed gets a digest
    of the old one, so that no two speakers become one."""
    plain = F.regexp_replace(speaker, r"[^\p{L}\p{N}_-]+", "_")
    kept = (plain == speaker) & (speaker != "")
    return F.when(speaker.isNull(), UNNAMED).when(kept, speaker).otherwise(F.concat(plain, F.lit("-"), F.left(F.md5(speaker), F.lit(8))))


def _message(said: Column, perspective: Column) -> Column:
    own = said["role"].eqNullSafe(perspective)
    role = F.when(said["role"].eqNullSafe(F.lit(SYSTEM)), SYSTEM).when(own, "assistant").otherwise("user")
    return F.struct(role.alias("role"), F.when(role == "user", _name(said["role"])).alias("name"), _plain(said["text"]).alias("content"), own.alias("learn"))


def _head(message: Column) -> Column:
    name = F.when(message["name"].isNotNull(), F.concat(F.lit(" name="), message["name"])).otherwise(F.lit(""))
    return F.concat(F.lit(OPEN), message["role"], name, F.lit("\n"))


def _in_parts(turns: DataFrame) -> DataFrame:
    """``conv_id, part, turn, role, text`` with at most ``TURNS_PER_PART`` different rows in a part.

    Turn numbers alone make the parts of most dialogues. Where many rows share turn numbers, the dialogue's
    rows are sorted over all tasks, and counts per task tell each row's place.
    """
    block = F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(0))
    rows = turns.select("conv_id", block.alias("part"), "turn", "role", "text")
    crowded = stored(rows.groupBy("conv_id", "part").count().where(F.col("count") > TURNS_PER_PART)
                     .select(F.col("conv_id").alias("_conv")).distinct(), "crowded")
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    order = ["conv_id", "part", "turn", "role", "text"]
    placed = stored(rows.join(crowded, same, "left_semi").distinct().repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.spark_partition_id()), "placed")

    of_part = Window.partitionBy("_conv", "_part")
    earlier = of_part.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    more = F.ceil(F.col("_all") / TURNS_PER_PART) - 1  # parts that a block of turn numbers takes beyond its own
    so_far = F.sum(F.when(F.col("_before") == 0, more).otherwise(0)).over(Window.partitionBy("_conv").orderBy("_part", "_task"))
    counts = (placed.groupBy(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), F.col("_task").alias("_in"))
              .agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).withColumnRenamed("_in", "_task")
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).withColumn("_all", F.sum("_n").over(of_part))
              .withColumn("_shift", so_far - more).withColumnRenamed("_task", "_in"))
    place = F.col("_before") + F.col("_at") - F.col("_first")
    cut = placed.join(counts, same & (F.col("part") == F.col("_part")) & (F.col("_task") == F.col("_in"))).withColumn(
        "part", F.col("part") + F.col("_shift") + F.floor(place / TURNS_PER_PART))
    return rows.join(crowded, same, "left_anti").union(cut.select(rows.columns))


def _with_openings(rows: DataFrame) -> DataFrame:
    """``rows`` of parts, and in the later parts of a dialogue once more the system messages that open its first part."""
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    long = stored(rows.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("part").alias("_first"), F.max("part").alias("_last"))
                  .where("_first < _last"), "long-dialogues")
    of_long = rows.join(long, same)
    message = F.struct("turn", "role", "text")
    first = of_long.where("part = _first").groupBy("_conv").agg(F.array_sort(F.collect_set(message)).alias("said"))
    spoken = F.array_position(F.transform("said", lambda m: m["role"].eqNullSafe(F.lit(SYSTEM))), F.lit(False))
    opening = F.when(spoken == 0, F.col("said")).otherwise(F.slice("said", 1, spoken.cast("int") - 1))
    later = of_long.where("part > _first").select("conv_id", "part").distinct()
    repeated = later.join(first.select("_conv", opening.alias("opening")), same).select("conv_id", "part", F.inline("opening"))
    return rows.union(repeated.select(rows.columns))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """An example for every participant of every dialogue in ``turns(conv_id, turn, role, text)``, and in a long
    dialogue for every part in which the participant speaks.

    Participants are the roles other than ``system``. Returns ``conv_id, perspective, part, messages,
    text, learn_spans``:

    * ``messages``: ``role, name, content, learn`` of each turn, in order of turn, role and text;
    * ``text``: the messages as one string;
    * ``learn_spans``: ``begin, end`` in characters of what the model should learn to write in it,
      the assistant's contents with their end markers.

    Turn numbers from 0 to ``TURNS_PER_PART - 1`` are part 0, and so on. If more messages than that share
    them, they take several parts and later ones move up, so no row grows without bound. Later parts begin with the
    system messages that open the first one, at most ``TURNS_PER_PART`` more.
    Rows repeated exactly count once. A NULL text is empty; a NULL role is a user named ``unknown`` and
    no participant; a NULL turn comes first; rows with a NULL conv_id form one dialogue. A dialogue of
    system messages alone gives no example.
    """
    said = (_with_openings(_in_parts(turns)).groupBy("conv_id", "part")
            .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("said")))
    speakers = F.array_distinct(F.filter(F.col("said.role"), lambda role: role != SYSTEM))
    rotated = said.withColumn("perspective", F.explode(speakers)).select(
        "conv_id", "perspective", "part", F.transform("said", lambda m: _message(m, F.col("perspective"))).alias("messages"))

    text = F.array_join(F.transform("messages", lambda m: F.concat(_head(m), m["content"], F.lit(f"{CLOSE}\n"))), "")

    def add(seen: Column, m: Column) -> Column:
        begin = seen["length"] + F.char_length(_head(m))
        end = begin + F.char_length(m["content"]) + len(CLOSE)
        span = F.when(m["learn"], F.array(F.struct(begin.alias("begin"), end.alias("end")))).otherwise(F.expr("array()"))
        return F.struct((end + 1).alias("length"), F.concat(seen["spans"], span).alias("spans"))

    none = F.struct(F.lit(0).alias("length"), F.expr("cast(array() as array<struct<begin: int, end: int>>)").alias("spans"))
    return rotated.select("*", text.alias("text"), F.aggregate("messages", none, add, lambda seen: seen["spans"]).alias("learn_spans"))
