"""Word hashes of a whole text, computed with arrays inside Spark tasks."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PIECE = 1 << 22
_SPAN = 1 << 16
_random = np.random.default_rng(20)
_LETTER = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[SPACE] = 0
_POWER = np.cumprod(np.full(_SPAN, 0x9E3779B97F4A7C15, np.uint64))


def scrambled(x: np.ndarray) -> np.ndarray:
    """64-bit values with every bit depending on every bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _pieces(data: bytes):
    """Parts of at most about PIECE bytes that end between words."""
    start = 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and not SPACE[data[end]]:
            end += 1
        yield data[start:end]
        start = end


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash for every word of a UTF-8 text, in order.

    A word is a run of bytes other than white space.  Memory beyond the result
    stays bounded by the length of a piece or of the longest word.
    """
    found = []
    for piece in _pieces(data):
        letters = np.frombuffer(piece, np.uint8)
        inside = ~SPACE[letters]
        starts = np.flatnonzero(inside[1:] > inside[:-1]) + 1
        if len(inside) and inside[0]:
            starts = np.append(0, starts)
        if not len(starts):
            continue
        ends = np.append(starts[1:], len(letters))
        place = np.arange(starts[0], len(letters)) - np.repeat(starts, ends - starts)
        terms = _LETTER[letters[starts[0] :]] * _POWER[place & (_SPAN - 1)]
        if len(far := np.flatnonzero(place >= _SPAN)):
            # The factors start anew after _SPAN bytes, so each further span of a word has its own besides.
            terms[far] *= scrambled((place[far] // _SPAN).astype(np.uint64)) | np.uint64(1)
        found.append(np.add.reduceat(terms, starts - starts[0]))
    return scrambled(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words."""
    count = max(len(hashes) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for offset in range(length):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[offset : offset + count]
    return scrambled(total)
