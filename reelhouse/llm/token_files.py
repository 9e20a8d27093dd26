"""Token files: the ids of a corpus in document order, entropy-coded in independent blocks.

A token file is a folder of Parquet datasets, which Spark writes and reads on any file system:

* ``frequencies`` (token, frequency): one table for the whole corpus, adding up to 2 ** 20;
* ``blocks``: a row for each run of whole documents of about ``BLOCK`` ids. ``words``,
  ``states`` and ``lengths`` are those of :mod:`reelhouse.llm.range_coder`, ``checksum`` is the CRC-32
  of the ids, ``doc_ids`` and ``n_tokens`` list the documents, and ``part`` and ``start`` place the block.

Parts follow one another in document order, so an id's position is the number of ids in
earlier parts plus ``start``. Any block can be decoded alone, and any segment within it.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.llm.chunks import ChunkIds, binary_column, encoded, joined
from reelhouse.llm.range_coder import RangeCoder, scaled_frequencies
from reelhouse.llm.storage import bound_batches, stored

BLOCK = 1 << 20  # ids after which a block is closed
END = 2  # follows the ids of every document


@functools.lru_cache(maxsize=2)
def _chunk_ids(tokenizer: str) -> ChunkIds:
    """For one Python worker: the chunk store over a tokenizer given as JSON."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    from tokenizers import Tokenizer

    t = Tokenizer.from_str(tokenizer)
    t.encode_special_tokens = True  # their strings in a text are ordinary text
    width = np.zeros(max(t.get_vocab().values()) + 1, np.int64)  # in bytes, each written as one character
    for token, i in t.get_vocab().items():
        width[i] = len(token)

    def tokenize(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in t.encode_batch_fast(joined(chunks), add_special_tokens=False)])
        ends, at = np.cumsum([len(c) if c.isascii() else len(c.encode()) for c in chunks]), np.cumsum(width[ids])
        last = np.searchsorted(at, ends)
        if at[-1] != ends[-1] or (at[last] != ends).any():
            raise ValueError("the tokenizer isn't byte-level, or changes texts before it splits them")
        return np.diff(last + 1, prepend=0), ids

    return ChunkIds(tokenize)


def token_blocks(documents: DataFrame, tokenizer: str, end_id: int = END) -> DataFrame:
    """Blocks of plain ids (unsigned 32-bit) of whole documents, in ascending doc_id order. ``tokens`` and
    ``counts`` say how often each id occurs in a block, so that frequencies don't need the ids again."""
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)  # a fixed vocabulary, under 2 MB
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held, docs, sizes = TaskContext.get().partitionId(), 0, [], [], []

        def block() -> pa.RecordBatch:
            listed = [pa.ListArray.from_arrays([0, len(x)], x) for x in (pa.concat_arrays(docs), pa.array(np.concatenate(sizes)))]
            ids = np.concatenate(held).astype("<u4")
            counts = np.bincount(ids)
            used = np.flatnonzero(counts)
            listed += [pa.ListArray.from_arrays([0, len(used)], x) for x in (pa.array(used), pa.array(counts[used]))]
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([start], pa.int64()), *listed, pa.array([ids.tobytes()])],
                                              ["part", "start", "doc_ids", "n_tokens", "tokens", "counts", "ids"])

        for batch in batches:
            for first, last, ids, at in encoded(batch, _chunk_ids(shared.value)):
                held.append(np.insert(ids, at[1:], end_id))
                docs.append(batch.column("doc_id")[first:last])
                sizes.append(np.diff(at) + 1)
                if sum(map(len, held)) >= BLOCK:
                    yield block()
                    start += sum(map(len, held))
                    held, docs, sizes = [], [], []
        if held:
            yield block()

    placed = documents.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")) \
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    return placed.mapInArrow(run, f"part int, start long, doc_ids array<{kind}>, n_tokens array<long>, tokens array<long>, counts array<long>, ids binary")


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for tokens, counts in zip(batch.column("tokens"), batch.column("counts"), strict=True):
            if (last := tokens.values[-1].as_py()) >= len(total):
                total = np.append(total, np.zeros(last + 1 - len(total), np.int64))
            total[tokens.values.to_numpy()] += counts.values.to_numpy()
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = END) -> None:
    """Tokenise ``documents(doc_id, text)`` with a byte-level tokenizer given as JSON and write ``path``.

    A NULL or empty text has the end id alone. Documents with equal or NULL doc_ids are each
    written; NULLs come first. No documents give empty datasets.
    """
    spark = documents.sparkSession
    blocks = stored(token_blocks(documents, tokenizer, end_id), "token-blocks")
    # As many rows as the vocabulary has tokens.
    counts = blocks.select("tokens", "counts").mapInArrow(_counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 0, np.int64)
    table[counts["token"]] = counts["n"]
    frequencies = scaled_frequencies(table)
    used = np.flatnonzero(frequencies)
    spark.createDataFrame(list(zip(used.tolist(), frequencies[used].tolist(), strict=True)), "token long, frequency long") \
        .coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(shared.value)
        for batch in batches:
            for row in range(len(batch)):
                packed = batch.column("ids")[row].as_buffer()
                words, states, lengths = coder.encode(np.frombuffer(packed, "<u4"))
                one = batch.slice(row, 1)
                yield pa.RecordBatch.from_arrays(
                    [*(one.column(c) for c in ("part", "start", "doc_ids", "n_tokens")),
                     *(pa.array([x]) for x in (words, states)), pa.array([lengths], pa.list_(pa.int64())), pa.array([zlib.crc32(packed)])],
                    ["part", "start", "doc_ids", "n_tokens", "words", "states", "lengths", "checksum"])

    kind = blocks.schema["doc_ids"].dataType.simpleString()
    blocks.mapInArrow(code, f"part int, start long, doc_ids {kind}, n_tokens array<long>, words binary, states binary, "
                            "lengths array<long>, checksum long").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a token file; a damaged block fails."""
    bound_batches(spark)
    pairs = spark.read.parquet(f"{path}/frequencies").toPandas()  # as many rows as the vocabulary has tokens
    frequencies = np.zeros(int(pairs["token"].max()) + 1 if len(pairs) else 0, np.uint64)
    frequencies[pairs["token"]] = pairs["frequency"]
    shared = spark.sparkContext.broadcast(frequencies)
    blocks = spark.read.parquet(f"{path}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(shared.value)
        for batch in batches:
            for row in batch.select(["part", "start", "words", "states", "lengths", "checksum"]).to_pylist():
                docs, sizes = batch.column("doc_ids")[0].values, batch.column("n_tokens")[0].values.to_numpy()
                batch = batch.slice(1)
                at = np.concatenate([[0], np.cumsum(sizes)])
                ids = coder.decode(row["words"], row["states"], row["lengths"], int(at[-1])).astype("<u4")
                if zlib.crc32(ids) != row["checksum"]:
                    raise ValueError(f"the block at {row['start']} of part {row['part']} in {path} is damaged")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(docs), row["part"], np.int32)), docs, pa.array(at[:-1] + row["start"]), pa.array(sizes),
                     binary_column(ids.view(np.uint8), at * 4)],
                    ["part", "doc_id", "start", "n_tokens", "ids"])

    # One row per part, so the running sum is short.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    rows = blocks.mapInArrow(run, f"part int, doc_id {kind}, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
