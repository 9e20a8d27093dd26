"""Benchmark passages in a corpus, found by latent semantic retrieval and confirmed in the words.

1. Every benchmark item becomes a TF-IDF vector, with frequencies from the passages of the whole corpus. A
   randomised SVD, whose products are computed by tasks over the items, gives the latent space.
2. Every passage of a document (``WINDOW`` words, each overlapping the next by half) is projected and
   compared with all items; those above ``COSINE`` are candidates.
3. Places with one of an item's rarest words are candidates too, if the words around them have enough of the
   item's in any order. Every match with ``PARAPHRASE`` of an item's words has such a place, also one that
   is short, lies among other items' words, or has words too common to tell passages apart.
4. A candidate's surrounding words are compared with the item's in order. A longest common subsequence of
   ``COPY`` of the item is a copy. One of ``PARAPHRASE`` is a paraphrase if the item's answer, its last
   sentence or line, is there too, and for a passage close in the latent space ``REWORDED`` is enough. An item
   of one sentence has no answer of its own, and ``PARAPHRASE`` of it is needed.

Words are runs of characters without white space and ASCII punctuation, in lower case.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import words
from reelhouse.llm.storage import bound_batches, stored

WINDOW = 32  # words in a passage
STRIDE = WINDOW // 2  # signs this close together are one candidate
RANK = 128  # latent dimensions
SPARE = 16  # more directions sampled by the SVD than it keeps
POWER_STEPS = 3
COSINE = 0.5
ITEMS = 5_000  # searched for in one pass; a larger benchmark takes more passes
SLOTS = 1 << 16  # hashed words
COPY = 0.8
PARAPHRASE = 0.6
REWORDED = 0.4
ANSWER = 0.8  # of the answer's words, in order
BLOCK = 1 << 20  # bytes of text in one step

SEPARATORS = words.SPACES.copy()
SEPARATORS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
VALUES = words.byte_values(SEPARATORS)
SENTENCE_END = re.compile(r"[.?!]+[\"')\]”’»]*\s+|[。？！]|[\r\n]+")


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words of some rows, and the offset of each row's."""
    starts = words.word_starts(data, offsets, SEPARATORS)
    return words.keys(data, starts, VALUES), np.searchsorted(starts, offsets)


def slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(48)).astype(np.int64)


def common_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence, all of ``a`` at once as bits of a number."""
    places: dict[int, int] = {}
    for i, key in enumerate(a.tolist()):
        places[key] = places.get(key, 0) | 1 << i
    every = (1 << len(a)) - 1
    free = every
    for key in b.tolist():
        here = free & places.get(key, 0)
        if here:
            free = (free + here | free - here) & every
    return len(a) - free.bit_count()


@dataclass
class Item:
    item_id: int
    keys: np.ndarray
    answer: np.ndarray  # the whole item if it is one sentence
    answered: bool  # whether the answer is a sentence of its own
    counts: dict[int, int]  # how often each word's key occurs


def _item(row) -> Item:
    def keys(text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        return word_keys(data, np.array([0, len(data)]))[0]

    sentences = [s for s in SENTENCE_END.split(row.text) if len(keys(s))] or [""]
    own = keys(row.text)
    return Item(row.item_id, own, keys(sentences[-1]), len(sentences) > 1, Counter(own.tolist()))


def passage_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many passages of all documents each hashed word occurs, and the number of passages.
    (Frequencies count passages side by side, without overlap.)"""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, passages = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            data, offsets = words.text_bytes(batch.column("text"))
            for first, last in words.row_blocks(offsets, BLOCK):
                keys, _ = word_keys(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                pairs = np.sort(np.arange(len(keys)) // WINDOW * SLOTS + slots(keys))
                total += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % SLOTS, minlength=SLOTS)
                passages += len(keys) // WINDOW + 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], passages))], ["slot", "n"])

    counts = documents.select(F.lower("text").alias("text")).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(SLOTS + 1, np.int64)
    out[counts["slot"]] = counts["n"]
    return out[:SLOTS], int(out[-1])


def latent_space(items: DataFrame, weight: np.ndarray) -> np.ndarray:
    """The leading right singular vectors (hashed word, dimension) of the items' TF-IDF matrix.

    ``items`` has ``slots array<int>``, an item's hashed words; ``weight`` is each word's inverse
    document frequency. Tasks multiply their rows of the matrix with a random sample of directions and
    with its transpose; only sums with a row per word reach the driver, ``SLOTS`` at most.
    """
    used = np.flatnonzero(weight)
    size = min(RANK + SPARE, len(used))
    basis = np.linalg.qr(np.random.default_rng(5).standard_normal((len(used), size)))[0]
    row_of = np.zeros(SLOTS, np.int64)
    row_of[used] = np.arange(len(used))

    def product(basis: np.ndarray) -> np.ndarray:
        shared = items.sparkSession.sparkContext.broadcast(basis.astype(np.float32))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shared.value.shape)
            seen = np.zeros(len(total), bool)
            for batch in batches:
                for found in batch.column("slots"):
                    own = found.values.to_numpy()
                    own = own[weight[own] > 0]
                    if len(own):
                        v = weight[own] / np.sqrt(np.square(np.bincount(own, weight[own])).sum())
                        at = row_of[own]
                        np.add.at(total, at, np.outer(v, v @ shared.value[at]))
                        seen[at] = True
            rows = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(list(total[rows]), pa.list_(pa.float64()))], ["row", "sums"])

        parts = items.mapInArrow(multiply, "row long, sums array<double>")
        added = parts.groupBy("row").agg(*[F.sum(F.col("sums")[i]).alias(f"c{i}") for i in range(basis.shape[1])]).toPandas()
        out = np.zeros(basis.shape)
        out[added["row"]] = added.drop(columns="row")
        return out

    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(product(basis))[0]
    inner = basis.T @ product(basis)
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    out = np.zeros((SLOTS, min(RANK, size)), np.float32)
    out[used] = basis @ vectors[:, np.argsort(-values)[:RANK]]
    return out


def _unit(v: np.ndarray) -> np.ndarray:
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


@dataclass(eq=False)
class Index:
    """What tasks need to search."""

    items: list[Item]
    lengths: np.ndarray  # words of each item
    first: np.ndarray  # where each hashed word's items begin in ``signed``, and the end
    signed: np.ndarray  # the items that have the word as a sign
    word: np.ndarray  # row of each hashed word in ``held``; 0 if no item has it
    held: np.ndarray  # (word, item) as packed bits: whether the item has the word
    telling: np.ndarray  # row of each hashed word in ``projection``; -1 if it tells nothing
    projection: np.ndarray  # to the latent space
    answered: np.ndarray  # items with an answer of their own
    vectors: np.ndarray  # their places in the latent space


def _span(length):
    """Words of a text in which an item is looked for, so that words far apart don't add up."""
    return length + length // 4


def _with_enough_words(place: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray, index: Index, least: float) -> np.ndarray:
    """Which candidates can match: some stretch between ``low`` and ``high`` has the share ``least`` of the item's
    words in any order. A match always has, so this loses none. ``place`` is each word's row in ``held``."""
    lengths, reach = index.lengths[item], high - low
    out = np.zeros(len(item), bool)
    if not len(item):
        return out
    held, row = index.held.ravel(), np.append(place * index.held.shape[1], np.zeros(reach.max(), np.int32))
    byte, bit = (item >> 3).astype(np.int32)[:, None], (128 >> (item & 7)).astype(np.uint8)[:, None]
    for length in np.unique(lengths).tolist():
        span, own = _span(length), np.flatnonzero(lengths == length)
        width = reach[own].max()
        around = np.lib.stride_tricks.sliding_window_view(row, width)
        for some in np.array_split(own, len(own) * width // BLOCK + 1):
            there = held.take(around[low[some]] + byte[some]) & bit[some] != 0
            there &= np.arange(width) < reach[some, None]
            hits = np.cumsum(there, axis=1, dtype=np.int32)
            hits[:, span:] -= hits[:, :-span].copy()
            out[some] = hits.max(axis=1) >= least * length
    return out


Candidates = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # row, item, and the first and last word around


def _by_rare_words(keys: np.ndarray, rows: np.ndarray, index: Index) -> Candidates:
    place = slots(keys)
    count = index.first[place + 1] - index.first[place]
    told = np.repeat(np.arange(len(keys)), count)
    near = index.signed[np.arange(len(told)) + np.repeat(index.first[place] - np.cumsum(count) + count, count)]
    owner = np.searchsorted(rows, told, "right") - 1
    begin = rows[owner] + (told - rows[owner]) // STRIDE * STRIDE
    _, once = np.unique(begin * len(index.items) + near, return_index=True)
    near, owner, begin = near[once], owner[once], begin[once]
    spans = _span(index.lengths[near])
    lows, highs = np.maximum(rows[owner], begin - spans), np.minimum(rows[owner + 1], begin + STRIDE + spans)
    return owner, near, lows, highs


def _by_meaning(keys: np.ndarray, rows: np.ndarray, index: Index) -> Candidates:
    """Passages close to an item in the latent space. Only items with an answer: the others need a share of
    words that the rare words find."""
    place = index.telling[slots(keys)]
    told = np.flatnonzero(place >= 0)
    halves = np.concatenate([np.arange(low, max(high, low + 1), STRIDE) for low, high in zip(rows[:-1], rows[1:], strict=True)])
    owner = np.searchsorted(rows, halves, "right") - 1
    half_of = np.searchsorted(halves, told, "right") - 1
    sums = np.zeros((len(halves) + 1, index.projection.shape[1]), np.float32)
    edges = np.flatnonzero(np.diff(half_of, prepend=-1))
    count = np.diff(np.append(edges, len(told)))
    for k in range(STRIDE):  # the k-th telling word of every half passage
        some = edges[count > k]
        sums[half_of[some]] += index.projection[place[told[some + k]]]
    joined = np.append(owner[1:] == owner[:-1], False)
    sums[:-1][joined] += sums[1:][joined]
    half, near = np.nonzero(_unit(sums[:-1]) @ index.vectors.T >= COSINE)
    near, owner = index.answered[near], owner[half]
    spans = _span(index.lengths[near])
    return owner, near, np.maximum(rows[owner], halves[half] - spans), np.minimum(rows[owner + 1], halves[half] + WINDOW + spans)


def _matches(keys: np.ndarray, rows: np.ndarray, index: Index) -> Iterator[tuple[int, Item, float, float, int]]:
    """Row, item, shares of the item and of its answer that are there in order, and the first word."""
    seen: set[tuple[int, int]] = set()
    place = index.word[slots(keys)]
    for search, least in ((_by_rare_words, PARAPHRASE), (_by_meaning, REWORDED)):
        owner, near, lows, highs = search(keys, rows, index)
        able = _with_enough_words(place, lows, highs, near, index, least)
        for doc, i, low, high in zip(*(a[able].tolist() for a in (owner, near, lows, highs)), strict=True):
            item = index.items[i]
            if (doc, i) in seen:
                continue
            around = keys[low:high]
            # Words in common in any order are quicker to count, and never fewer than those in order.
            there = item.counts.keys() & around.tolist()
            if sum(map(item.counts.__getitem__, there)) < least * len(item.keys) or common_in_order(item.keys, around) < least * len(item.keys):
                continue
            span = _span(len(item.keys))
            step = max(1, len(item.keys) // 8)
            starts = range(0, max(1, len(around) - span + step), step)
            share, best = max((common_in_order(item.keys, around[s:s + span]) / len(item.keys), -s) for s in starts)
            answer = common_in_order(item.answer, around[-best:-best + span]) / max(1, len(item.answer))
            if share >= COPY or share >= least and (answer >= ANSWER or not item.answered):
                seen.add((doc, i))
                yield doc, item, share, answer, int(low - best - rows[doc])


def fit(documents: DataFrame, benchmark: DataFrame) -> Iterator[Index]:
    """The search indexes of a benchmark, weighted by a corpus: one for each ``ITEMS`` items with words, which
    is what the driver and every task hold at once."""
    spark = documents.sparkSession
    bound_batches(spark)
    rows = benchmark.where("text is not null and item_id is not null").select("item_id", F.lower("text").alias("text")).toLocalIterator()
    weight = None
    for items in batched((i for i in map(_item, rows) if len(i.keys)), ITEMS):
        if weight is None:
            frequency, passages = passage_frequencies(documents)
            weight = np.log((passages + 1) / (frequency + 1))
        yield _index(spark, list(items), weight)


def _index(spark: SparkSession, items: list[Item], weight: np.ndarray) -> Index:
    common = np.bincount(np.concatenate([np.unique(slots(i.keys)) for i in items]), minlength=SLOTS)  # items with the word
    vocabulary = np.flatnonzero(common)
    word = np.zeros(SLOTS, np.int32)
    word[vocabulary] = np.arange(len(vocabulary)) + 1
    held = np.zeros((len(vocabulary) + 1, -(-len(items) // 8)), np.uint8)
    signs = []
    for n, i in enumerate(items):
        own = slots(i.keys)
        held[word[own], n >> 3] |= 128 >> (n & 7)
        least = sum(k < PARAPHRASE * len(own) for k in range(len(own)))  # words that a match has
        rarest = own[np.argsort(common[own], kind="stable")][:len(own) - least + 1]
        signs += [(slot, n) for slot in np.unique(rarest).tolist()]
    slot, signed = np.array(sorted(signs)).T

    tells = np.zeros(SLOTS)
    tells[vocabulary] = np.where(weight[vocabulary] < 1.5, 0, weight[vocabulary])  # words in over a fifth of all passages tell nothing
    if not tells.any():  # a corpus of a few passages, in which every word is frequent
        tells[vocabulary] = 1.0
    matrix = stored(spark.createDataFrame([(slots(i.keys).tolist(),) for i in items], "slots array<int>"), "items")
    projection = (latent_space(matrix, tells) * tells[:, None]).astype(np.float32)
    used = np.flatnonzero(projection.any(axis=1))
    telling = np.full(SLOTS, -1, np.int32)
    telling[used] = np.arange(len(used))
    answered = np.flatnonzero([i.answered for i in items])
    vectors = _unit(np.array([projection[slots(items[n].keys)].sum(axis=0) for n in answered]).reshape(-1, projection.shape[1]))
    return Index(items, np.array([len(i.keys) for i in items]), np.searchsorted(slot, np.arange(SLOTS + 1)), signed, word, held,
                 telling, projection[used], answered, vectors)


def _search(column: pa.Array, index: Index) -> Iterator[tuple[int, Item, float, float, int]]:
    """The matches of a column of lower-case texts, each with its row."""
    data, offsets = words.text_bytes(column)
    for first, last in words.row_blocks(offsets, BLOCK):
        keys, at = word_keys(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        for row, *match in _matches(keys, at, index):
            yield first + row, *match


def contaminated_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, kind, share, answer_share, first_word``.

    Reads ``documents(doc_id, text)`` and ``benchmark(item_id, text)``. A row is an item in a
    document: ``kind`` is ``copy`` or ``paraphrase``, the shares tell how much of the item and of its
    answer are there in order, and ``first_word`` counts from 0 where it begins. Documents and items
    that are NULL, empty or without words match nothing. Repeated rows are each searched.
    """
    spark = documents.sparkSession
    id_kind, doc_kind = (t.schema[c].dataType.simpleString() for t, c in ((benchmark, "item_id"), (documents, "doc_id")))
    schema = f"doc_id {doc_kind}, item_id {id_kind}, kind string, share double, answer_share double, first_word long"
    texts = documents.select("doc_id", F.lower("text").alias("text"))
    found = [texts.mapInArrow(_finder(spark.sparkContext.broadcast(index)), schema) for index in fit(documents, benchmark)]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def _finder(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := list(_search(batch.column("text"), shared.value)):
                rows, hits, shares, answers, begins = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array([h.item_id for h in hits]),
                     pa.array(["copy" if s >= COPY else "paraphrase" for s in shares]), pa.array(shares), pa.array(answers), pa.array(begins)],
                    ["doc_id", "item_id", "kind", "share", "answer_share", "first_word"])

    return run


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that hold a benchmark item; all other rows and all columns stay as they were."""
    left = documents
    for index in fit(documents, benchmark):
        clean = _cleaner(documents.sparkSession.sparkContext.broadcast(index))
        left = left.select("*", F.lower("text").alias("_lower_case_text")).mapInArrow(clean, documents.schema)
    return left


def _cleaner(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(len(batch), bool)
            clean[[row for row, *_ in _search(batch.column(batch.num_columns - 1), shared.value)]] = False
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(clean))

    return run
