"""The languages of mixed texts: script ranges narrow them down, a Viterbi path labels the words.

Training counts, for every language, how often letter runs (a word's letters three at a time,
its edges included) and scripts occur. To label a text, each word is scored for the
languages that use its script; the best path through the words pays a penalty for every
change of language, so a single odd word doesn't change it. Runs of one language are spans.

Letter runs are hashed to a table of fixed size, so the model stays small whatever it is trained on.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words
from reelhouse.llm.storage import bound_batches

TABLE = 1 << 16  # hashed letter runs
MAIN_SHARE = 0.3  # of a document's letters, in its main language
LONG = 4_096  # words; a longer text is cut into stretches
STRETCH = 128  # words in a stretch, for each language
SWITCH = 12.0  # what a change of language costs, as a log-likelihood
USED = 0.001  # a language uses a script that at least this share of its letters belongs to
BLOCK = 1 << 20  # bytes of text in one step
UNKNOWN = "und"

# Scripts by first code point; each range ends where the next begins.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "other"), (0x1780, "Khmer"),
    (0x1800, "Mongolian"), (0x18B0, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x2C60, "Latin"), (0x2C80, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3130, "Hangul"), (0x3190, "other"),
    (0x31F0, "Kana"), (0x3200, "other"), (0x3400, "Han"), (0xA000, "other"), (0xA720, "Latin"), (0xA800, "other"),
    (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"), (0x31350, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_RANGE_STARTS = np.array([at for at, _ in SCRIPTS])
_RANGE_SCRIPTS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

_tables: dict[str, np.ndarray] = {}


def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its lower-case form if it is a letter, else 0; and its script."""
    if not _tables:
        points = range(0x110000)
        lower = np.fromiter((ord(c.lower()[0]) if (c := chr(p)).isalpha() else 0 for p in points), np.uint32, len(points))
        _tables["lower"] = lower
        _tables["script"] = _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, np.arange(len(points)), "right") - 1].astype(np.int8)
    return _tables["lower"], _tables["script"]


@dataclass
class Words:
    """The words (runs of letters) of a block of rows."""

    row: np.ndarray  # the row of each word
    begin: np.ndarray  # first character within its row
    size: np.ndarray  # letters
    script: np.ndarray  # of its first letter
    runs: np.ndarray  # hashed letter runs, as many for a word as it has letters
    first_run: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of UTF-8 rows that lie end to end."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    rows = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    lower, scripts = _letters()
    letters = lower[points]
    inside = letters > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = rows[:-1][rows[:-1] < rows[1:]]
    begins[edges] = inside[edges]
    at = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    size = np.flatnonzero(ends) + 1 - at
    row = np.searchsorted(rows, at, "right") - 1
    # Each letter with its neighbours within the word; 0 stands for the word's edge.
    before = np.where(begins, 0, np.roll(letters, 1)).astype(np.uint64)
    after = np.where(ends, 0, np.roll(letters, -1)).astype(np.uint64)
    key = (before * np.uint64(0x110000) + letters) * np.uint64(0x110000) + after
    runs = (words.mixed(key[inside] * np.uint64(words.FACTOR)) >> np.uint64(48)).astype(np.int64)
    return Words(row, at - rows[row], size, scripts[points[at]], runs, np.cumsum(size) - size)


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # (hashed letter run, language): log-likelihood
    uses: np.ndarray  # (script, language): whether the language uses the script


def train(labelled: DataFrame) -> Model:
    """A model from ``labelled(text, lang)``; rows with a NULL in either teach nothing.

    All rows are counted. What comes back to the driver is at most a row for each language and
    each of the ``TABLE`` hashed letter runs.
    """

    bound_batches(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            data, offsets = words.text_bytes(batch.column("text"))
            for first, last in words.row_blocks(offsets, BLOCK):
                found = find_words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                own = langs[first:last][found.row]
                for lang in set(langs[first:last]):
                    mine = own == lang
                    sums = total.setdefault(lang, np.zeros(TABLE + len(SCRIPT_NAMES), np.int64))
                    sums[:TABLE] += np.bincount(found.runs[np.repeat(mine, found.size)], minlength=TABLE)
                    sums[TABLE:] += np.bincount(found.script[mine], found.size[mine], minlength=len(SCRIPT_NAMES)).astype(np.int64)
        for lang, sums in total.items():
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(sums[used])], ["lang", "feature", "n"])

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counts["lang"]))
    table = np.zeros((TABLE + len(SCRIPT_NAMES), len(languages)))
    table[counts["feature"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    runs, scripts = table[:TABLE], table[TABLE:]
    scores = np.log((runs + 0.1) / (runs.sum(axis=0) + 0.1 * TABLE))
    uses = scripts >= np.maximum(1, USED * scripts.sum(axis=0))
    return Model(languages, scores.astype(np.float32), uses)


def _short_paths(scores: np.ndarray, rows: np.ndarray, penalty: float) -> np.ndarray:
    """:func:`best_path` of rows that take their steps side by side, longest first."""
    n, k = scores.shape
    if not n:
        return np.zeros(0, np.int64)
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    length = np.diff(np.append(first, n))
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    running = np.searchsorted(-length, -np.arange(length[0]), "left")  # rows longer than each step
    came = np.zeros((n, k), np.int8 if k < 128 else np.int32)
    value = scores[first].copy()
    stay = np.arange(k)
    for step in range(1, length[0]):
        m = running[step]
        at = first[:m] + step
        top = value[:m].argmax(axis=1)
        changed = value[np.arange(m), top] - penalty
        switch = changed[:, None] > value[:m]
        came[at] = np.where(switch, top[:, None], stay)
        value[:m] = np.where(switch, changed[:, None], value[:m]) + scores[at]
    path = np.zeros(n, np.int64)
    here = value.argmax(axis=1)
    for step in range(length[0] - 1, -1, -1):
        m = running[step]
        at = first[:m] + step
        path[at] = here[:m]
        here[:m] = came[at, here[:m]] if step else here[:m]
    return path


def _long_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """:func:`best_path` of one row, cut into stretches that take their steps side by side.

    First every stretch is run for each language that the word before it may have. Joined, these tables
    tell the languages at all cuts, and between known ends each stretch has a best path of its own.
    """
    n, k = scores.shape
    size = STRETCH * k
    words_at = np.zeros((-(-n // size), size, k), np.float32)  # words that score 0 fill the last stretch and change no language
    words_at.reshape(-1, k)[:n] = scores
    count = np.arange(len(words_at))

    ends = np.where(np.eye(k, dtype=bool), 0.0, -np.inf)[None].repeat(len(words_at), axis=0)  # stretch, language before, last language
    for step in range(size):
        ends = np.maximum(ends, ends.max(axis=2, keepdims=True) - penalty) + words_at[:, step, None]
    value, before = np.zeros(k), np.zeros((len(words_at), k), np.int64)
    for s in count:
        total = value[:, None] + ends[s]
        before[s], value = total.argmax(axis=0), total.max(axis=0)
    at_cut = np.append(count, value.argmax())
    for s in count[::-1]:
        at_cut[s] = before[s, at_cut[s + 1]]

    came = np.zeros((size, len(words_at), k), np.int8 if k < 128 else np.int32)
    states = np.where(np.arange(k) == at_cut[:-1, None], 0.0, -np.inf)
    for step in range(size):
        top = states.argmax(axis=1)
        changed = (states[count, top] - penalty)[:, None]
        came[step] = np.where(changed > states, top[:, None], np.arange(k))
        states = np.maximum(states, changed) + words_at[:, step]
    path, here = np.zeros((len(words_at), size), np.int64), at_cut[1:]
    for step in range(size - 1, -1, -1):
        path[:, step] = here
        here = came[step, count, here]
    return path.ravel()[:n]


def best_path(scores: np.ndarray, rows: np.ndarray, penalty: float = SWITCH) -> np.ndarray:
    """The best language of every word: ``scores(word, language)``, words of equal ``rows`` in order."""
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    length = np.diff(np.append(first, len(rows)))
    long = length > LONG
    path, short = np.zeros(len(rows), np.int64), np.repeat(~long, length)
    for begin, size in zip(first[long], length[long]):
        path[begin:begin + size] = _long_path(scores[begin:begin + size], penalty)
    path[short] = _short_paths(scores[short], rows[short], penalty)
    return path


SPANS = "array<struct<lang: string, begin: int, end: int>>"


def _labels(column: pa.Array, model: Model, penalty: float) -> Iterator[tuple[int, int, list[pa.Array]]]:
    """For row ranges of a text column: first row, last row, and their languages, scores and spans."""
    names = pa.array(model.languages)
    barred = np.where(model.uses.any(axis=1, keepdims=True) & ~model.uses, np.float32(-1e4), np.float32(0))
    data, offsets = words.text_bytes(column)
    for first, last in words.row_blocks(offsets, BLOCK):
        n = last - first
        found = find_words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        scores = np.zeros((0, len(names)), np.float32)
        if len(found.row):
            scores = np.add.reduceat(model.scores[found.runs], found.first_run) + barred[found.script]
        path = best_path(scores, found.row, penalty)
        letters = np.bincount(found.row * len(names) + path, found.size, minlength=n * len(names)).reshape(n, -1)
        total, best = letters.sum(axis=1), letters.argmax(axis=1)
        cut = np.flatnonzero(np.diff(found.row, prepend=-1).astype(bool) | np.diff(path, prepend=-1).astype(bool))
        end = np.append(cut[1:], len(path)) - 1
        spans = pa.StructArray.from_arrays(
            [names.take(pa.array(path[cut])), pa.array(found.begin[cut].astype(np.int32)),
             pa.array((found.begin + found.size)[end[:len(cut)]].astype(np.int32))], ["lang", "begin", "end"])
        edges = np.searchsorted(found.row[cut], np.arange(n + 1)).astype(np.int32)
        yield first, last, [pa.array(np.where(total > 0, np.array(model.languages, object)[best], UNKNOWN), pa.string()),
                            pa.array(letters[np.arange(n), best] / np.maximum(total, 1)), pa.ListArray.from_arrays(pa.array(edges), spans)]


def label_languages(documents: DataFrame, model: Model, penalty: float = SWITCH) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every row of ``documents(doc_id, text)``.

    ``spans`` lists ``lang, begin, end`` (characters) of each run of words in one language;
    ``lang_pred`` is the language with most letters, the first by name on a tie, and ``score`` its
    share of the letters. A text without letters, or NULL, has ``und``, 0 and no spans; so have all texts
    if the model has learned no language. A word in a script that no learned language uses may be any of them.
    """
    if not model.languages:
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.expr(f"cast(array() as {SPANS})").alias("spans"))
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # TABLE rows, a column for each language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, labels in _labels(batch.column("text"), shared.value, penalty):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], *labels], ["doc_id", "lang_pred", "score", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, spans {SPANS}")


def with_known_language(documents: DataFrame, model: Model, languages: Collection[str] | None = None, least: float = MAIN_SHARE) -> DataFrame:
    """``documents`` mainly in one of ``languages`` (by default any that the model has learned): that language has
    most letters, and at least a share ``least`` of them. All columns and the rows left stay as they were.

    Texts that are NULL, empty or without letters are in no language and go, as do those that mix several languages
    without a main one."""
    wanted = pa.array(sorted(set(model.languages) & set(model.languages if languages is None else languages)), pa.string())
    if not len(wanted):
        return documents.where(F.lit(False))
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, (langs, scores, _) in _labels(batch.column("text"), shared.value, SWITCH):
                yield batch.slice(first, last - first).filter(pc.and_(pc.is_in(langs, wanted), pc.greater_equal(scores, least)))

    return documents.mapInArrow(run, documents.schema)
