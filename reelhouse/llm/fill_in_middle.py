"""Fill-in-the-middle examples: a text cut into prefix, middle and suffix, with the middle moved last.

Where a text is cut, and in which order its parts come, follows from its key alone, so a text gets
the same example in every run. Texts are cut between units, code points by default.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import bound_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CODE_POINT = r"(?s:.)"
PIECE = 1 << 20  # code points matched at once: each repetition kept takes memory


def unit_ends(units: regex.Pattern, text: str, piece: int = PIECE) -> np.ndarray:
    """Where each unit of ``text`` ends. ``units`` is ``(unit)*``: one match of the whole text keeps
    every repetition of its group, so the ends come without a loop.

    A text beyond ``piece`` code points is matched piece by piece. A unit that a piece's end may have
    cut is matched again with the next piece, or with a longer one if it alone fills a piece."""
    ends, at, size = [], 0, piece
    while at < len(text):
        stop = min(len(text), at + size)
        match = units.fullmatch(text, at, stop) if stop == len(text) else units.match(text, at, stop)
        found = match.ends(1) if match else []
        if stop < len(text) and units.pattern != f"({CODE_POINT})*":
            found = found[:-1]
        if not found and stop == len(text):
            raise ValueError("the text is not a sequence of units")
        if found:
            ends.append(np.array(found, np.int64))
            at, size = found[-1], piece
        else:
            size *= 2
    return np.concatenate(ends) if ends else np.zeros(0, np.int64)


def _cuts(unit: str):
    """A function giving the number of units of each text, and the offsets in code points at which the
    prefix and the middle end, from two random numbers."""
    @F.pandas_udf("n long, prefix_end long, middle_end long")
    def cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        units, out = regex.compile(f"({unit})*"), []
        for text, a, b in zip(texts, first, second):
            ends = unit_ends(units, text)
            n = len(ends)
            low, high = sorted((a % (n + 1), b % (n + 1)))
            out.append((n, ends[low - 1] if low else 0, ends[high - 1] if high else 0))
        return pd.DataFrame(out, columns=["n", "prefix_end", "middle_end"], dtype="int64")
    return cuts


def _draw(key: Column, seed: int, i: int) -> Column:
    """The i-th random number of a key: eight hexadecimal digits of a digest."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = CODE_POINT, seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Each text as a training example: ``<key>, n, form, prefix_chars, middle_chars, output``.

    ``n`` is the number of units. ``form`` is ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle),
    ``spm`` (``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first_percent`` of the cut texts) or
    ``plain``: the text unchanged, for ``plain_percent`` of all, for empty texts, and for those that hold a
    marker, which could not be told from ours. The two lengths are code points, NULL for ``plain``.

    A NULL text counts as empty and a NULL key as an empty one. Rows with equal keys are cut at the same
    draws, repeated rows give repeated examples, other columns are left out, and an empty table gives no
    rows. A text of any length is cut as a whole; only matching proceeds by pieces.
    """
    bound_batches(docs.sparkSession)
    k = docs[key]
    rows = docs.select(k.alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"), *[_draw(k, seed, i).alias(f"h{i}") for i in range(4)])
    rows = rows.withColumn("cut", _cuts(unit)("text", "h0", "h1"))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(marker))
    form = (F.when((F.col("text") == "") | marked | (F.col("h2") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("h3") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    start, end = F.col("cut.prefix_end").cast("int"), F.col("cut.middle_end").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), start))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", end + 1, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", start + 1, end - start))
    return rows.withColumn("form", form).select(
        F.col("key").alias(key), "cut.n", "form",
        F.when(F.col("form") != "plain", start.cast("long")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", (end - start).cast("long")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text behind an example."""
    parts = F.split(output, "<[PSM]>")  # a cut text holds no marker of its own
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
