"""Token ids of many texts, each distinct stretch of text tokenised once.

Byte-level BPE splits a text before it merges. A run of white space that follows other text
always begins a new piece, and so does a punctuation mark that follows a letter. A text may
therefore be cut there into chunks (mostly a space and a word, or marks), and the ids of the
chunks, put together, are those of the text.
Chunks repeat, so a tokenizer only sees those that a task hasn't met before.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelhouse.llm import words

KNOWN_CHUNKS = 1_000_000  # kept per Python worker; beyond it, the store starts again
AT_ONCE = 4_096  # new chunks given to a tokenizer together; its own results take far more room than ids
BLOCK = 1 << 20  # bytes of text in one step

ASCII_SPACES = " \t\n\v\f\r"
LETTERS, MARKS = np.zeros((2, 256), bool)
LETTERS[[*string.ascii_letters.encode()]] = True
MARKS[[*string.punctuation.encode()]] = True

# UTF-8 of the white space beyond ASCII: U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Row starts, ASCII white space that follows other text, and ASCII marks that follow ASCII letters."""
    space = words.SPACES[data]
    after = space.copy()
    for lead in {s[0] for s in WIDE_SPACES}:
        at = np.flatnonzero(data == lead)
        for s in WIDE_SPACES if len(at) else ():
            if s[0] == lead:
                found = at[at <= len(data) - len(s)]
                for k in range(1, len(s)):
                    found = found[data[found + k] == s[k]]
                for k in range(len(s)):
                    after[found + k] = True
    begins = space.copy()
    begins[1:] &= ~after[:-1]
    begins[1:] |= MARKS[data[1:]] & LETTERS[data[:-1]]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(begins)


def joined(chunks: list[str]) -> list[str]:
    """The chunks put together to fewer texts, which split where the chunks begin: at white space
    that follows other text. A tokenizer takes a long text sooner than many short ones."""
    breaks = [i for i, (last, c) in enumerate(pairwise(chunks), 1) if c[0] not in ASCII_SPACES or last[-1].isspace()]
    return ["".join(chunks[low:high]) for low, high in zip([0, *breaks], [*breaks, len(chunks)], strict=True)]


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The positions first[i], first[i] + 1, ... of ``count[i]`` items each, in order."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


class ChunkIds:
    """Ids of chunks met so far, over a function that tokenises a list of new chunks: it returns how
    many ids each has, and all ids."""

    def __init__(self, tokenize: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.tokenize = tokenize
        self.number = np.zeros(1 << 16, np.int32)  # of the chunk whose key leads here, or to a place shortly before; 0 if there is none
        self.keys = np.zeros(1, np.uint64)  # by number, which counts from 1
        self.edges = np.zeros(2, np.int64)  # where each chunk's ids begin, and the end
        self.ids = np.zeros(0, np.uint32)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """The chunks' numbers, 0 for new ones."""
        place = (keys % np.uint64(len(self.number))).astype(np.int64)
        out = self.number[place]
        others = np.flatnonzero((self.keys[out] != keys) & (out > 0))
        while len(others):
            place[others] = (place[others] + 1) % len(self.number)
            out[others] = found = self.number[place[others]]
            others = others[(self.keys[found] != keys[others]) & (found > 0)]
        return out

    def _learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        found = [self.tokenize(chunks[at:at + AT_ONCE]) for at in range(0, len(chunks), AT_ONCE)]
        count, ids = (np.concatenate(part) for part in zip(*found, strict=True))
        number = np.arange(len(self.keys), len(self.keys) + len(keys), dtype=np.int32)
        self.keys = np.concatenate([self.keys, keys])
        self.edges = np.concatenate([self.edges, self.edges[-1] + np.cumsum(count)])
        self.ids = np.concatenate([self.ids, ids])
        if 2 * len(self.keys) > len(self.number):
            self.number = np.zeros(1 << (4 * len(self.keys)).bit_length(), np.int32)
            number = np.arange(1, len(self.keys), dtype=np.int32)
        place = (self.keys[number] % np.uint64(len(self.number))).astype(np.int64)
        while len(place):
            free = self.number[place] == 0
            self.number[place[free]] = number[free]
            left = self.number[place] != number
            place, number = (place[left] + 1) % len(self.number), number[left]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in a block, and where each row's begin."""
        starts = chunk_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        keys = words.keys(data, starts, words.BYTE_VALUES)
        number = self._numbers(keys)
        new = np.flatnonzero(number == 0)
        if len(new):
            distinct, at = np.unique(keys[new], return_index=True)
            if len(self.keys) + len(distinct) > KNOWN_CHUNKS and len(self.keys) > 1:
                ChunkIds.__init__(self, self.tokenize)
                return self.encode(data, offsets)
            ends = np.append(starts[1:], len(data))
            text = data.tobytes()
            self._learn(distinct, [text[starts[i]:ends[i]].decode("utf-8", "replace") for i in new[at].tolist()])
            number[new] = self._numbers(keys[new])
        first = self.edges[number]
        count = self.edges[number + 1] - first
        ids = self.ids[spread(first, count)]
        before = np.concatenate([[0], np.cumsum(count)])
        return ids, before[np.searchsorted(starts, offsets)]


def encoded(batch: pa.RecordBatch, chunk_ids: ChunkIds, block: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For row ranges of a batch: first row, last row, all ids, and each row's offset."""
    data, offsets = words.text_bytes(batch.column("text"))
    for first, last in words.row_blocks(offsets, block):
        ids, at = chunk_ids.encode(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        yield first, last, ids, at


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow column of byte strings that lie end to end in ``data``."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())
