"""Token ids of whole texts, with each distinct piece of text encoded once.

A byte-level BPE file splits text into words before any merge. Text is cut at places where a word ends
for certain, and the ids of a piece are remembered under a hash: natural text repeats its words, so most
pieces only need to be looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import regex

# The word pattern of byte-level BPE files that use their built-in split.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Characters that are encoded together, and bytes that are hashed together.
BLOCK = 8_000_000
HASHED = 1_000_000

_JOINS = re.compile(r" \S")
_SPACES = {*range(0x09, 0x0E), *range(0x1C, 0x21)}
# Bytes that start a visible character for certain: not those that may start a space outside ASCII.
_VISIBLE = np.array([b not in _SPACES | {0xC2, 0xE1, 0xE2, 0xE3} for b in range(256)])
_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
_OTHER = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the letters from U+0100 on, in byte order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Flags for bytes where a word starts whatever the text around: not all such places, but most.

    A word starts at a space before a visible character, and where an ASCII letter meets another ASCII
    character.
    """
    found = np.zeros(len(data), bool)
    found[:-1] = (data[:-1] == ord(" ")) & _VISIBLE[data[1:]]
    found[1:] |= _LETTER[data[:-1]] & _OTHER[data[1:]]
    return found


def split_words(pieces: Sequence[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The bytes of all pieces, and where each word and each piece ends in them.

    Pieces that start with a space and a visible character start a word whatever stands before them, so
    the pattern passes over many of them at once.
    """
    lengths, joined = [], []
    for piece in pieces:
        if not _JOINS.match(piece):
            if joined:
                lengths += map(len, WORDS.findall("".join(joined)))
            lengths += map(len, WORDS.findall(piece))
            joined = []
        else:
            joined.append(piece)
    lengths += map(len, WORDS.findall("".join(joined)))
    text = "".join(pieces)
    data = text.encode("utf-8", "replace")
    words, ends = np.cumsum(np.array(lengths, np.int64)), np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    if len(data) > len(text):  # lengths in characters become places of bytes
        at_byte = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
        words, ends = at_byte[words], at_byte[ends]
    return data, words, ends


def _hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece; ``starts`` ends with the end of the last piece."""
    found = []
    at = 0
    while at < len(starts) - 1:
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + HASHED, side="right")) - 1)
        own, lengths = starts[at:end] - starts[at], np.diff(starts[at:end + 1])
        place = np.arange(lengths.sum()) - np.repeat(own, lengths)
        powers = np.multiply.accumulate(np.full(lengths.max() + 1, 0x9E3779B97F4A7C15, np.uint64))
        values = (data[starts[at]:starts[end]] + np.uint64(1)) * powers[place]
        values ^= values >> np.uint64(29)
        found.append(np.add.reduceat(values, own) * powers[0] + lengths.astype(np.uint64))
        at = end
    return np.concatenate([np.empty(0, np.uint64), *found])


class PieceEncoder:
    """Encodes texts with ``encode_pieces``, which gives the ids of distinct pieces and how many each has.

    ``special`` maps the texts of added tokens to their ids; they are found before words are split. About
    ``remembered`` pieces are kept (some 50 bytes each); beyond that the memory starts anew, which costs
    time only.
    """

    def __init__(self, encode_pieces: Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]], special: dict[str, int],
                 remembered: int = 2_000_000):
        self.encode_pieces, self.special, self.remembered = encode_pieces, special, remembered
        longest_first = sorted(special, key=len, reverse=True)
        self.find_special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")")
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)  # ascending, with the first id and number of ids of each
        self.begins, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= BLOCK:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        parts = [self.find_special.split(t) if any(s in t for s in self.special) else [t] for t in texts]
        raw = [p.encode("utf-8", "replace") for ps in parts for p in ps]
        joined = b"".join(raw)
        data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([0, *map(len, raw)])
        begins = np.append(word_starts(data), True)
        for i in np.flatnonzero([j % 2 for ps in parts for j in range(len(ps))]).tolist():
            begins[ends[i]:ends[i + 1]] = False  # an added token is one piece
        begins[ends] = True
        starts = np.flatnonzero(begins)
        hashes, first, piece = np.unique(_hashes(data, starts), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if new.any():
            bounds = zip(starts[first[new]].tolist(), starts[first[new] + 1].tolist(), strict=True)
            self._learn(hashes[new], [joined[a:b].decode() for a, b in bounds])
        place = np.searchsorted(self.hashes, hashes)[piece]
        counts = self.counts[place]
        tokens = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(self.begins[place] - tokens[:-1], counts) + np.arange(tokens[-1])]
        cuts = tokens[np.searchsorted(starts, ends[np.cumsum([0, *map(len, parts)])])].tolist()
        if len(self.hashes) > self.remembered:
            self._forget()
        return (ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False))

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        ids, counts = self.encode_pieces(pieces)
        begins = np.cumsum(counts) - counts
        if self.special and not self.special.keys().isdisjoint(pieces):
            for i, piece in enumerate(pieces):
                if piece in self.special:
                    ids[begins[i]], counts[i] = self.special[piece], 1
        order = np.argsort(np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes = np.concatenate([self.hashes, hashes])[order]
        self.begins = np.concatenate([self.begins, begins + len(self.ids)])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.ids = np.concatenate([self.ids, ids])
