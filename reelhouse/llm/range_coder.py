"""A static range asymmetric numeral system over token ids, many lanes at a time with numpy.

Ids are dealt to ``LANES`` interleaved states. Every ``SEGMENT`` ids the states are written
down as a checkpoint and begin anew, so all segments of a block are coded side by side.
"""

from __future__ import annotations

import numpy as np

BITS = 20  # frequencies add up to 2 ** BITS
LANES = 64
STEPS = 256
SEGMENT = LANES * STEPS
LOW = np.uint64(1 << 31)  # states stay from here up to 2 ** 63


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to add up to 2 ** BITS, at least 1 for every id that occurs."""
    present = counts > 0
    if not present.any():
        return np.zeros(len(counts), np.uint64)
    room = (1 << BITS) - int(present.sum())
    out = np.floor(counts / counts.sum() * room).astype(np.int64) + present
    out[np.argmax(out)] += (1 << BITS) - out.sum()
    return out.astype(np.uint64)


class RangeCoder:
    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.frequency, dtype=np.uint64) - self.frequency
        self.id_at = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))
        self.padding = int(np.argmax(frequencies)) if len(frequencies) else 0

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes, list[int]]:
        """The coded words, the checkpoints' states, and how many words each segment has."""
        if not len(ids):
            return b"", b"", []
        segments = -(-len(ids) // SEGMENT)
        steps = min(STEPS, -(-len(ids) // LANES))
        padded = np.full(segments * steps * LANES, self.padding, np.int64)
        padded[:len(ids)] = ids
        table = padded.reshape(segments, steps, LANES)
        state = np.full((segments, LANES), LOW, np.uint64)
        words = np.zeros(table.shape, np.uint32)
        sent = np.zeros(table.shape, bool)
        for step in range(steps - 1, -1, -1):
            f, start = self.frequency[table[:, step]], self.start[table[:, step]]
            full = state >= f << np.uint64(63 - BITS)
            words[:, step], sent[:, step] = state.astype(np.uint32), full
            state = np.where(full, state >> np.uint64(32), state)
            whole = state // f
            state = (whole << np.uint64(BITS)) + (state - whole * f) + start
        return words[sent].astype("<u4").tobytes(), state.astype("<u8").tobytes(), sent.sum(axis=(1, 2)).tolist()

    def decode(self, words: bytes, states: bytes, lengths: list[int], n: int) -> np.ndarray:
        """The first ``n`` ids, all segments read side by side from their checkpoints."""
        if not n:
            return np.zeros(0, np.uint32)
        stream = np.append(np.frombuffer(words, "<u4").astype(np.uint64), np.uint64(0))
        state = np.frombuffer(states, "<u8").astype(np.uint64).reshape(-1, LANES)
        at = (np.cumsum(lengths) - lengths)[:, None]
        steps = min(STEPS, -(-n // LANES))
        out = np.empty((len(state), steps, LANES), np.uint32)
        for step in range(steps):
            slot = state & np.uint64((1 << BITS) - 1)
            ids = self.id_at[slot]
            out[:, step] = ids
            state = self.frequency[ids] * (state >> np.uint64(BITS)) + slot - self.start[ids]
            empty = state < LOW
            place = at + np.cumsum(empty, axis=1)
            state = np.where(empty, state << np.uint64(32) | stream[np.where(empty, place - 1, 0)], state)
            at = place[:, -1:]
        return out.reshape(-1)[:n]
