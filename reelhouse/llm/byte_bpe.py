"""Byte-level BPE through sentencepiece: a model made straight from a vocabulary of ranks.

The vocabulary holds byte strings; sentencepiece works on characters. Every byte is
therefore written as one printable character (space as ``Ġ``), a token's score is its negative
rank, and normalisation is off, so sentencepiece merges exactly the pairs that the ranks
call for. Decoding maps the characters of the pieces back to bytes.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words
from reelhouse.llm.chunks import ChunkIds, binary_column, encoded, spread
from reelhouse.llm.storage import bound_batches

#: Splits a text into the pieces that are merged separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes that stand for themselves; the others take the characters from U+0100 on, in order.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
OTHERS = [b for b in range(256) if b not in PRINTABLE]
CHARACTERS = {b: chr(b) for b in PRINTABLE} | {b: chr(0x100 + i) for i, b in enumerate(OTHERS)}
TO_CHARACTERS = {b: c for b, c in CHARACTERS.items()}
TO_BYTES = {c: b for b, c in CHARACTERS.items()}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (a line each: base64 of the bytes, then the rank) by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """A protocol buffer field: a whole number, a 32-bit float or a length with bytes."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the positions in ``tokens``.

    One piece follows them for unknown characters, which texts mapped from bytes never hold.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, mapped(t).encode()) + _field(2, float(-i)) + _field(3, normal)) for i, t in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


def mapped(data: bytes) -> str:
    return data.decode("latin-1").translate(TO_CHARACTERS)


@functools.lru_cache(maxsize=2)
def _coder(model: bytes) -> tuple[ChunkIds, np.ndarray, np.ndarray]:
    """For one Python worker: the chunk store, and the bytes of all tokens end to end with their offsets."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = processor.get_piece_size() - 1
    tokens = [bytes(map(TO_BYTES.__getitem__, processor.id_to_piece(i))) for i in range(n)]
    whole = {mapped(t): i for i, t in enumerate(tokens)}
    split = regex.compile(SPLIT).findall

    def tokenize(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [[mapped(p.encode()) for p in split(c)] for c in chunks]
        new = list({p for c in pieces for p in c if p not in whole})
        ids = dict(zip(new, processor.encode(new, num_threads=1), strict=True)) if new else {}
        found = [[i for p in c for i in ([whole[p]] if p in whole else ids[p])] for c in pieces]
        count = np.fromiter(map(len, found), np.int64, len(found))
        return count, np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum()))

    return ChunkIds(tokenize), np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def _decoded(ids: np.ndarray, at: np.ndarray, flat: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes that each row's ids stand for."""
    ids = ids.astype(np.int64)
    length = edges[ids + 1] - edges[ids]
    return binary_column(flat[spread(edges[ids], length)], np.concatenate([[0], np.cumsum(length)])[at])


def encode(texts: DataFrame, tokens: list[bytes], decoded: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``texts(doc_id, text)``; with ``decoded``, also the bytes
    that the ids decode to, in the same pass.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. A NULL or empty text
    has no ids. Repeated rows and NULL ids pass through; other columns are not read.
    """
    bound_batches(texts.sparkSession)
    model = texts.sparkSession.sparkContext.broadcast(sentencepiece_model(tokens))  # a fixed vocabulary, about 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_ids, flat, edges = _coder(model.value)
        for batch in batches:
            for first, last, ids, at in encoded(batch, chunk_ids):
                columns = [batch.column("doc_id")[first:last], pa.array(np.diff(at)), binary_column(ids.astype("<u4").view(np.uint8), at * 4)]
                if decoded:
                    columns.append(_decoded(ids, at, flat, edges))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"][:len(columns)])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary{', decoded binary' if decoded else ''}")


def decode(encoded_texts: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``encoded_texts`` (as :func:`encode` returns it) with ``decoded``, the bytes that the ids stand for."""
    model = encoded_texts.sparkSession.sparkContext.broadcast(sentencepiece_model(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, flat, edges = _coder(model.value)
        for batch in batches:
            packed, offsets = words.text_bytes(batch.column("ids").cast(pa.large_binary()))
            for first, last in words.row_blocks(offsets, 1 << 20):
                ids, at = packed[offsets[first]:offsets[last]].view("<u4"), (offsets[first:last + 1] - offsets[first]) // 4
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, _decoded(ids, at, flat, edges)],
                    [*part.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded_texts.schema)
    return encoded_texts.mapInArrow(run, f"{schema}, decoded binary")


def round_trip_digests(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """For each document: how many tokens it has, and SHA-256 digests of its ids and of the decoded bytes."""
    return encode(documents, tokens, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
