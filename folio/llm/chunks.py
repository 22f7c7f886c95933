"""Tokenising long texts from the remembered ids of their chunks.

The byte-level vocabularies used here split a text into pre-tokens: runs of letters, of digits or
of other signs, each with at most one space before it, and runs of white space. Cutting a text
where two pre-tokens meet changes none of its ids, and most chunks of a corpus repeat: each is
encoded once and its packed ids are reused. Cutting, finding the distinct chunks and putting ids
together are array operations over the bytes of many texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

_BYTES_AT_ONCE = 1 << 22

#: What a byte can begin or continue. Of ``_OTHER`` bytes nothing is known, so nothing is cut on their account.
_OTHER, _SPACE, _WHITE, _LETTER, _DIGIT, _SIGN, _APOSTROPHE, _VISIBLE = range(8)


def _kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    for byte in range(0x21, 0x7F):
        sign = chr(byte)
        kinds[byte] = _LETTER if sign.isalpha() else _DIGIT if sign.isdigit() else _SIGN
    kinds[ord("'")] = _APOSTROPHE
    kinds[ord(" ")] = _SPACE
    kinds[0x09:0x0E] = _WHITE
    # First bytes of characters beyond ASCII. Those of C2, E2 and E3 include white space.
    kinds[0xC3:0xF5] = _VISIBLE
    kinds[0xE2:0xE4] = _OTHER
    return kinds


def _meetings() -> np.ndarray:
    """Whether a cut may stand between two bytes, by eight times the kind of the first plus that of the second."""
    words, signs = {_LETTER, _DIGIT}, {_SIGN, _APOSTROPHE}
    meet = np.zeros((8, 8), bool)
    for a in words | signs:
        for b in range(8):
            # An apostrophe and letters after it can be one pre-token.
            other_run = b in words | signs and a != b and not {a, b} <= signs and (a, b) != (_APOSTROPHE, _LETTER)
            meet[a, b] = b in {_SPACE, _WHITE} or other_run
    meet[_WHITE, [_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _VISIBLE]] = True
    return meet.ravel()


_KINDS, _MEETINGS = _kinds(), _meetings()

#: How chunks begin that are cut off from any text before them: a space and something surely visible.
WORD_STARTS = frozenset(bytes((0x20, byte)) for byte in range(256) if _KINDS[byte] >= _LETTER and byte != 0xE1)


def cuts_between_pre_tokens(text: bytes) -> np.ndarray:
    """For each byte of the UTF-8 ``text``, whether to cut before it; every such place lies between two pre-tokens."""
    data = np.frombuffer(text, np.uint8)
    kinds = _KINDS[data]
    # The Latin letters with accents, but for the signs of multiplication and division among them.
    first = np.flatnonzero(data[:-1] == 0xC3)
    first = first[(data[first + 1] != 0x97) & (data[first + 1] != 0xB7)]
    kinds[first] = kinds[first + 1] = _LETTER
    # Two blocks of characters that begin with E1 hold white space.
    first = np.flatnonzero(data[:-1] == 0xE1)
    kinds[first[np.isin(data[first + 1], (0x9A, 0xA0))]] = _OTHER
    cuts = np.zeros(len(data), bool)
    cuts[1:] = _MEETINGS[kinds[:-1] * 8 + kinds[1:]]
    # The last white space before something visible never belongs to the white space before it.
    cuts[:-1] |= ((kinds[:-1] == _SPACE) | (kinds[:-1] == _WHITE)) & (kinds[1:] >= _LETTER)
    return cuts


class ChunkEncoder:
    """Encodes UTF-8 texts to packed little-endian unsigned 32-bit ids.

    ``encode`` turns a list of distinct chunks into the packed ids of each. About ``limit`` chunks are
    remembered; beyond it the memory is emptied and filled again, which changes no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], limit: int = 400_000):
        self._encode, self._limit, self._known = encode, limit, {}

    def __call__(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The packed ids of each text, in order. Bytes that are not UTF-8 count as replacement characters."""
        for some in _some_at_once(text.decode("utf-8", "replace").encode("utf-8") for text in texts):
            # A zero byte after each text keeps the next one from changing how it is cut.
            joined = b"\0".join([*some, b""])
            ends = np.cumsum([len(text) + 1 for text in some]) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            cuts = cuts_between_pre_tokens(joined)
            cuts[starts] = cuts[ends] = True
            borders = np.append(np.flatnonzero(cuts), len(joined))
            buffers = [None, pa.py_buffer(borders), pa.py_buffer(joined)]
            chunks = pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, buffers).dictionary_encode()
            ids = self._ids_of(chunks.dictionary.to_pylist()).take(chunks.indices)
            at = np.frombuffer(ids.buffers()[1], np.int64, len(borders))
            packed = memoryview(ids.buffers()[2])
            for a, b in zip(at[np.searchsorted(borders, starts)].tolist(), at[np.searchsorted(borders, ends)].tolist()):
                yield bytes(packed[a:b])

    def forget(self) -> None:
        """Free the memory of all chunks remembered so far."""
        self._known.clear()

    def _ids_of(self, chunks: list[bytes]) -> pa.Array:
        if len(self._known) > self._limit:
            self.forget()
        new = [chunk for chunk in chunks if chunk not in self._known]
        self._known.update(zip(new, self._encode(new)))
        return pa.array([self._known[chunk] for chunk in chunks], pa.large_binary())


def _some_at_once(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """``texts`` in lists of about four million bytes, so that most chunks of a list repeat."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= _BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def in_small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what a worker holds besides its input."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
