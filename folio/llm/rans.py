"""Range asymmetric numeral coding of token ids with one static frequency table.

A block is coded by many interleaved states that all advance together, so both directions are a
few array operations for thousands of ids. States are 64 bits wide and give off 32-bit words.
"""

from __future__ import annotations

import numpy as np

PRECISION = 20
LANES = 2048
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(PRECISION)


class FrequencyTable:
    """Frequencies of ids scaled to sum to ``2 ** PRECISION``, each at least 1 where the id occurs."""

    def __init__(self, counts: np.ndarray):
        present = counts > 0
        spare = (1 << PRECISION) - int(present.sum())
        if spare < 0:
            raise ValueError(f"more than {1 << PRECISION} distinct ids")
        share = np.floor(counts * (spare / max(int(counts.sum()), 1))).astype(np.int64)
        scaled = np.where(present, 1 + share, 0)
        if present.any():
            scaled[np.argmax(scaled)] += (1 << PRECISION) - int(scaled.sum())
        self.size = scaled.astype(np.uint64)
        self.start = np.concatenate(([0], np.cumsum(scaled)[:-1])).astype(np.uint64)
        self.id_of = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)


def encode(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """``ids`` as the final states of all lanes, then the words in the order decoding takes them."""
    state = np.full(LANES, _LOW, np.uint64)
    words = []
    for at in reversed(range(0, len(ids), LANES)):
        row = ids[at : at + LANES]
        size, lane = table.size[row], state[: len(row)]
        full = lane >= size << np.uint64(63 - PRECISION)
        words.append((lane[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        lane[full] >>= _WORD
        whole, rest = np.divmod(lane, size)
        lane[:] = (whole << _BITS) + rest + table.start[row]
    return b"".join([state.astype("<u8").tobytes(), *(w.tobytes() for w in reversed(words))])


def decode(data: bytes, n: int, table: FrequencyTable) -> np.ndarray:
    """The ``n`` ids that :func:`encode` turned into ``data``."""
    state = np.frombuffer(data, "<u8", LANES).astype(np.uint64)
    words = np.frombuffer(data, "<u4", offset=8 * LANES).astype(np.uint64)
    ids, taken = np.empty(n, np.uint32), 0
    for at in range(0, n, LANES):
        lane = state[: min(LANES, n - at)]
        slot = lane & np.uint64((1 << PRECISION) - 1)
        row = ids[at : at + LANES]
        row[:] = table.id_of[slot]
        lane[:] = table.size[row] * (lane >> _BITS) + slot - table.start[row]
        short = np.flatnonzero(lane < _LOW)
        lane[short] = (lane[short] << _WORD) | words[taken : taken + len(short)]
        taken += len(short)
    return ids
