"""Near duplicates by word shingles: MinHash bands propose, odd sketches estimate, full sets confirm.

A text's set holds its distinct runs of five words. Words are runs without ASCII white
space, A-Z lower-cased; a shorter text is one run. A MinHash sample of the set is folded
into an odd sketch: a bitmap in which each sample flips one bit. The number of ones in the
XOR of two sketches estimates how many samples differ, and does so precisely where the
similarity is high.

1. Texts with equal sets form a class; only one sketch of a class goes on.
2. Classes that agree on a whole band of samples meet in a bucket. Within a bucket, sketches
   are compared, and those that may reach the threshold are linked. The components are families; no two similar texts are in different families.
3. Within a family, the full sets are compared. The components of similar pairs are the
   groups of near duplicates.

A component's links lead from one member to the others, so a group's output is linear in its
size however many pairs are similar. :func:`reelhouse.llm.packing.packs` spreads large buckets and
families over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words
from reelhouse.llm.bloom import with_possible
from reelhouse.llm.components import components
from reelhouse.llm.packing import packs
from reelhouse.llm.storage import bound_batches, stored

WIDTH = 5  # words in a shingle
BANDS, ROWS = 40, 6  # at similarity 0.8, both texts miss all bands once in 200,000 pairs
SAMPLES = BANDS * ROWS
BITS = 512  # of an odd sketch
BUCKET_LIMIT = 2_000  # classes compared in one task
FAMILY_LIMIT = 32 << 20  # bytes of text compared in one task

_random = np.random.default_rng(7)
SCALE = (_random.integers(0, 2**31, SAMPLES, dtype=np.uint32) * 2 + 1)[:, None]
SHIFT = _random.integers(0, 2**32, SAMPLES, dtype=np.uint32)[:, None]
PLACE = _random.integers(1, 2**63, SAMPLES, dtype=np.uint64)
VALUES = words.byte_values()


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle keys of each text, in row order."""
    data, offsets = words.text_bytes(column)
    for first, last in words.row_blocks(offsets, 1 << 20):
        part, at = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        starts = words.word_starts(part, at)
        keys = words.keys(part, starts, VALUES)
        runs = np.zeros(max(0, len(keys) - WIDTH + 1), np.uint64)
        for k in range(WIDTH):
            runs = runs * np.uint64(words.FACTOR) + keys[k:k + len(runs)]
        runs = words.mixed(runs)
        bounds = np.searchsorted(starts, at)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if high - low >= WIDTH:
                yield np.unique(runs[low:high - WIDTH + 1])
            elif high > low:  # the whole sequence, which no run of five words equals
                text = hashlib.blake2b(keys[low:high].tobytes(), digest_size=8).digest()
                yield np.frombuffer(text, np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def class_of(shingles: np.ndarray) -> bytes:
    """A key that equal sets share, and no others even among very many."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each sampling function over a set that isn't empty."""
    low = np.full(SAMPLES, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(low, (short[at:at + 2048] * SCALE + SHIFT).min(axis=1), out=low)
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity bitmap of the samples: every sample flips the bit that it hashes to."""
    spots = words.mixed(samples.astype(np.uint64) * PLACE) % np.uint64(BITS)
    return np.packbits(np.bincount(spots.astype(np.int64), minlength=BITS).astype(np.uint8) & 1)


def estimated_similarity(ones: np.ndarray) -> np.ndarray:
    """The similarity that a number of ones in the XOR of two sketches speaks for."""
    share = np.minimum(2 * ones / BITS, 1 - 1 / BITS)
    return 1 + BITS / (4 * SAMPLES) * np.log1p(-share)


def least_estimate(threshold: float) -> float:
    """What the estimate of a pair at the threshold exceeds but once in millions of pairs:
    five standard deviations of the sampling error below."""
    return threshold - 5 * np.sqrt(threshold * (1 - threshold) / SAMPLES)


SKETCH_FIELDS = "n_shingles long, class binary, bands array<long>, sketch binary"


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, classes, bands, sketches = [], [], [], []
        for s in shingle_sets(batch.column("text")):
            counts.append(len(s))
            if not len(s):
                classes.append(None)
                bands.append(None)
                sketches.append(None)
                continue
            samples = minhash(s)
            classes.append(class_of(s))
            parts = words.mixed(samples.reshape(BANDS, ROWS).astype(np.uint64) @ PLACE[:ROWS] + PLACE[:BANDS])
            bands.append(parts.view(np.int64))
            sketches.append(odd_sketch(samples).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), batch.column("text_key"), pa.array(counts, pa.int64()), pa.array(classes, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["doc_id", "n_bytes", "text_key", "n_shingles", "class", "bands", "sketch"])


def forest(n: int, similar) -> list[tuple[int, int]]:
    """The components of ``n`` members, each as links from its first member to all others;
    ``similar(i, others)`` tells which others link to ``i``. A member that was found is not
    compared with later finds again, so a dense group takes about as many comparisons as it
    has members. Buckets of one group mostly share its first members, and so its links."""
    left, found = np.arange(n), []
    while len(left):
        root, left = int(left[0]), left[1:]
        queue = [root]
        while queue and len(left):
            i = queue.pop()
            near = similar(i, left)
            found += [(root, int(j)) for j in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return found


def _groups(rows: pd.DataFrame, key: str) -> Iterator[pd.DataFrame]:
    rows = rows.sort_values([key, "class"], ignore_index=True)
    edges = np.append(np.flatnonzero(rows[key].ne(rows[key].shift())), len(rows))
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        if high - low > 1:
            yield rows.iloc[low:high]


def _links(pairs: list[tuple[bytes, bytes]]) -> pd.DataFrame:
    return pd.DataFrame(pairs, columns=["a", "b"], dtype=object)


def _by_sketch(threshold: float):
    cutoff = least_estimate(threshold)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for group in _groups(rows, "bucket"):
            sketch = np.frombuffer(b"".join(group["sketch"]), np.uint64).reshape(len(group), -1)
            ids = group["class"].tolist()

            def near(i, others, sketch=sketch):
                return estimated_similarity(np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1)) >= cutoff

            out += [(ids[i], ids[j]) for i, j in forest(len(ids), near)]
        return _links(sorted(set(out)))

    return link


def _by_full_sets(threshold: float):
    percent, cutoff = round(100 * threshold), least_estimate(threshold)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for group in _groups(rows, "family"):
            sets = list(shingle_sets(pa.array(group["text"], pa.large_string())))
            sketch = np.frombuffer(b"".join(group["sketch"]), np.uint64).reshape(len(group), -1)
            ids = group["class"].tolist()

            def near(i, others, sets=sets, sketch=sketch):
                may = np.flatnonzero(estimated_similarity(np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1)) >= cutoff)
                linked, own = np.zeros(len(others), bool), sets[i]
                for k in may:
                    other = sets[others[k]]
                    if 100 * min(len(own), len(other)) < percent * max(len(own), len(other)):
                        continue
                    shared = np.count_nonzero(own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other)
                    linked[k] = 100 * shared >= percent * (len(own) + len(other) - shared)
                return linked

            out += [(ids[i], ids[j]) for i, j in forest(len(ids), near)]
        return _links(out)

    return link


def near_duplicate_groups(documents: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Of ``documents`` it reads ``doc_id`` and ``text``; two documents are linked when their
    sets' intersection is at least ``threshold`` (in whole hundredths) of their union. A
    row per document comes back: ``doc_id, n_shingles, component_id`` (the smallest doc_id
    that links lead to), ``kept`` (whether that is its own) and ``class`` (equal for equal sets).

    A text that is NULL, empty or without words has no shingles and stands alone. Repeated
    rows give repeated rows. Rows with a NULL doc_id take part; a group of them alone
    has a NULL component_id and is kept.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.md5("text").alias("text_key"))
    sketches = stored(texts.mapInArrow(_sketches, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, text_key string, {SKETCH_FIELDS}"), "sketches")
    classes = stored(
        sketches.where("class is not null").groupBy("class").agg(
            F.min("doc_id").alias("first_id"), F.max("n_bytes").alias("n_bytes"), F.min("text_key").alias("text_key"), F.max(F.struct("bands", "sketch")).alias("made"))
        .select("class", "first_id", "n_bytes", "text_key", "made.bands", "made.sketch"), "classes")

    bucket = F.posexplode("bands").alias("band", "value")
    members = classes.select("class", "sketch", bucket).select(
        "class", "sketch", F.xxhash64("band", "value").alias("bucket"), F.lit(1).alias("one"))
    # Buckets of the same classes, which alike texts form in most bands, are compared once.
    same = members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("class")).alias("who")).where("n > 1")
    chosen = stored(same.groupBy("n", "who").agg(F.min("bucket").alias("bucket")).select("bucket"), "buckets")
    met = packs(members.join(chosen, "bucket"), "bucket", "class", "one", BUCKET_LIMIT)
    families = components(met.groupBy("pack").applyInPandas(_by_sketch(threshold), "a binary, b binary"))

    # One text stands for a class. It is found by its own key, since a doc_id can be missing or repeated. Only
    # possible ones are shuffled, and one copy of each from a task.
    related = stored(classes.join(families.select(F.col("node").alias("class"), F.col("component").alias("family")), "class"), "related")
    packed = packs(related.select("class", "family", "text_key", "n_bytes", "sketch"), "family", "class", "n_bytes", FAMILY_LIMIT)
    wanted = with_possible(texts.select("text_key", "text"), "text_key", related.select("text_key")).where("possible").dropDuplicates(["text_key"])
    with_text = packed.join(wanted, "text_key")
    linked = components(with_text.select("pack", "family", "class", "sketch", "text").groupBy("pack")
                        .applyInPandas(_by_full_sets(threshold), "a binary, b binary"))

    groups = classes.select("class", "first_id").join(linked.withColumnRenamed("node", "class"), "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    firsts = stored(groups.groupBy("component").agg(F.min("first_id").alias("component_id")), "firsts")
    named = stored(groups.join(firsts, "component").select("class", "component_id"), "groups")
    placed = sketches.select("doc_id", "n_shingles", "class").join(named, "class", "left")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"), "class")


def without_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``documents`` with one document of each group left, all columns as they were.

    Documents without words stand alone and stay. Of rows that repeat both doc_id and text, one stays.

    Which ids go is decided without the texts. Only documents that may have such an id, or a repeated one,
    are shuffled; the others are copied.
    """
    groups = near_duplicate_groups(documents, threshold).select(F.xxhash64("doc_id").alias("key"), "kept")
    ids = groups.groupBy("key").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    doubtful = stored(ids.where("not kept or n > 1").select("key", "kept"), "doubtful")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("key"), F.md5("text").alias("text_key"))
    rows = with_possible(rows, "key", doubtful.select("key"))
    judged = rows.where("possible").join(doubtful, "key", "left").where("coalesce(kept, true)").dropDuplicates(["key", "text_key"])
    return rows.where("not possible").select("row.*").union(judged.select("row.*"))
