"""Words of many texts at once: byte positions and 64-bit keys, with numpy on Arrow buffers.

A text column arrives as one block of UTF-8 bytes with row offsets. Finding and keying words
there costs a few array passes per batch, where a Python loop over words costs far more.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# A random value for each byte, so that words differ in all bits; words are keyed as
# polynomials over these values, modulo 2 ** 64.
BYTE_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
BLOCK = 1 << 17  # bytes keyed in one step; bounds the temporary arrays
LONG = 256  # bytes; longer words could be made up so that their polynomials agree


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {"up": _powers(FACTOR, 2 * BLOCK), "down": _powers(INVERSE, 2 * BLOCK)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > len(_POWERS["up"]):  # one word longer than a block
        return _powers(FACTOR, n), _powers(INVERSE, n)
    return _POWERS["up"], _POWERS["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit keys."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each row; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, pa.scalar("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"", column.type))
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def row_blocks(offsets: np.ndarray, size: int):
    """Row ranges holding up to ``size`` bytes each, or one longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> np.ndarray:
    """Positions where a word begins; words never run over the end of a row."""
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    return np.flatnonzero(begins)


def keys(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit key for each stretch from one start to the next; bytes valued 0 don't count.

    Those of more than ``LONG`` bytes are keyed by a cryptographic hash."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK)))
        low = starts[first]
        high = starts[last] if last < len(starts) else len(data)
        up, down = powers(high - low)
        at = starts[first:last] - low
        out[first:last] = np.add.reduceat(values[data[low:high]] * up[:high - low], at) * down[at]
        first = last
    out = mixed(out)
    for i in np.flatnonzero(np.diff(starts, append=len(data)) > LONG).tolist():
        own = values[data[starts[i]:starts[i + 1] if i + 1 < len(starts) else len(data)]]
        own = own[own != 0]
        if len(own) > LONG:
            out[i] = int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little")
    return out


def byte_values(separators: np.ndarray = SPACES, fold_case: bool = True) -> np.ndarray:
    """Byte values for :func:`keys`: separators 0; with ``fold_case``, A-Z as a-z."""
    values = BYTE_VALUES.copy()
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[separators] = 0
    return values
