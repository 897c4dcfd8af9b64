"""Vectorised word and shingle hashes of whole texts, for use inside tasks.

Texts come as UTF-8 bytes.  A word is a maximal run of bytes outside a set of
separators, after lower-casing A-Z.  Its hash is a polynomial in its bytes
modulo 2**64, read off a running sum over the buffer, so no Python code runs
per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = np.uint64(0xD1342543DE82EF95)
#: Bytes hashed at a time; longer texts are cut between words.
CHUNK_BYTES = 1 << 20


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of letters, digits and non-ASCII characters.
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                for base in (_BASE, _INVERSE)
            )
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _hash_buffer(data: bytes, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of one lower-case buffer that
    ends with a separator."""
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 1, np.int8)
    inside[1:] = ~separator[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.of(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts


def _segments(text: bytes, separator: np.ndarray) -> Iterator[bytes]:
    """Cuts a long text after separators into parts of about CHUNK_BYTES."""
    start = 0
    while len(text) - start > CHUNK_BYTES:
        end, width = start + CHUNK_BYTES, CHUNK_BYTES
        while True:
            found = np.flatnonzero(separator[np.frombuffer(text[end - width : end], np.uint8)])
            if len(found) or end == len(text):
                break
            width, end = min(CHUNK_BYTES, len(text) - end), min(end + CHUNK_BYTES, len(text))
        end = end - width + int(found[-1]) + 1 if len(found) else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def word_hashes(texts: list[bytes | None], separator: np.ndarray = WHITE_SPACE) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; null and empty texts give none."""
    pending: list[bytes] = []
    size = 0
    for text in texts:
        text = text or b""
        if len(text) > CHUNK_BYTES:
            yield from _hash_many(pending, separator)
            pending, size = [], 0
            yield np.concatenate(
                [_hash_buffer(part.lower() + b" ", separator)[0] for part in _segments(text, separator)]
            )
            continue
        if size + len(text) > CHUNK_BYTES:
            yield from _hash_many(pending, separator)
            pending, size = [], 0
        pending.append(text)
        size += len(text) + 1
    yield from _hash_many(pending, separator)


def _hash_many(texts: list[bytes], separator: np.ndarray) -> Iterator[np.ndarray]:
    if not texts:
        return
    hashes, starts = _hash_buffer(b" ".join(texts).lower() + b" ", separator)
    borders = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    low = 0
    for high in borders.tolist():
        yield hashes[low:high]
        low = high


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    if not len(words):
        return words
    span = min(width, len(words))
    runs = np.zeros(len(words) - span + 1, np.uint64)
    for i in range(span):
        runs = runs * _SHINGLE_BASE + words[i : len(words) - span + 1 + i]
    return np.unique(mix(runs + np.uint64(span)))
