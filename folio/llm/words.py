"""Words of digits, letters A-Z in lower case, and characters beyond ASCII."""

from __future__ import annotations

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_TO_WORDS = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())


def lower_words(text: bytes) -> list[bytes]:
    """The words of UTF-8 ``text``; every other ASCII character parts them, and only A-Z change case."""
    return text.translate(_TO_WORDS).split()
