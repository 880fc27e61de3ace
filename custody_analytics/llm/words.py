"""Words of whole texts: letters and digits in a row, with A-Z lower-cased; every character beyond ASCII is a letter."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Turns the bytes between words into spaces and A-Z into a-z.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
# Bytes of text that are cut into words at once.
PIECE = 1 << 22


def plain_texts(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 of each text with nothing but words and spaces; empty for null."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").translate(PLAIN)


def pieces(plain: bytes, size: int = PIECE) -> Iterator[list[bytes]]:
    """The words of one text in order, in lists from about ``size`` bytes each; no word is cut."""
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + size)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end
