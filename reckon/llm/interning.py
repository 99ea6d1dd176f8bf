"""Interning word n-grams in open-addressed tables of NumPy arrays.

Texts arrive as Arrow columns.  Their words are cut out of the joined bytes at
once, and every n-gram finds its slot in a hash table that is filled for all
n-grams together: each tries the slot its xxhash64 names, and those that meet a
different n-gram there, told apart by comparing the bytes, move on by one slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: N-grams that share one table.
BLOCK = 1 << 20

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)

# Letters and digits of ASCII, lower-cased, and all bytes of other characters; the rest is a space.
_LETTER = np.full(256, 0x20, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _LETTER[_first : _last + 1] = np.arange(_first, _last + 1)
_LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)


@dataclass
class Words:
    """The words of some texts, joined by single spaces.

    Word i is ``text[starts[i]:ends[i]]``, and text k has the words ``bounds[k]`` to ``bounds[k + 1]``.
    ``text`` has eight more bytes at its end.
    """

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words(texts: pa.Array) -> Words:
    """The words of a column without nulls: letters and digits, A-Z lower-cased, and all beyond ASCII."""
    nothing, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    spaced = pc.binary_join_element_wise(texts.cast(pa.large_string()), nothing, space)
    offsets = np.frombuffer(spaced.buffers()[1], np.int64, len(spaced) + 1, 8 * spaced.offset)
    if not len(spaced):
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    letters = _LETTER[data]
    inside = letters != 0x20
    closing = np.zeros(len(inside), bool)
    closing[1:] = inside[:-1] & ~inside[1:]
    text = letters[inside | closing]
    ends = np.flatnonzero(text == 0x20)
    return Words(
        np.append(text, np.zeros(8, np.uint8)),
        np.append(0, ends + 1)[: len(ends)],
        ends,
        np.searchsorted(np.flatnonzero(closing), offsets - offsets[0]),
    )


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxhash64(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """xxhash64 of every piece of ``text``, which has eight more bytes at its end."""
    sizes = ends - starts
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    found = sizes.astype(np.uint64) + _P5
    for step in range(3):
        at = np.flatnonzero((sizes >= 8 * step + 8) & (sizes < 32))
        lane = _turned(eights[starts[at] + 8 * step] * _P2, 31) * _P1
        found[at] = _turned(found[at] ^ lane, 27) * _P1 + _P4
    done = sizes & ~7
    at = np.flatnonzero((sizes & 4 > 0) & (sizes < 32))
    four = eights[starts[at] + done[at]] & np.uint64(0xFFFFFFFF)
    found[at] = _turned(found[at] ^ (four * _P1), 23) * _P2 + _P3
    done = sizes & ~3
    for step in range(3):
        at = np.flatnonzero((sizes & 3 > step) & (sizes < 32))
        found[at] = _turned(found[at] ^ (text[starts[at] + done[at] + step] * _P5), 11) * _P1
    found = (found ^ (found >> np.uint64(33))) * _P2
    found = (found ^ (found >> np.uint64(29))) * _P3
    found ^= found >> np.uint64(32)
    for at in np.flatnonzero(sizes >= 32).tolist():
        found[at] = xxhash.xxh64_intdigest(text[starts[at] : ends[at]].tobytes())
    return found


def _same_bytes(text: np.ndarray, one: np.ndarray, other: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the pieces of ``sizes`` bytes that start at ``one`` and ``other`` are equal."""
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    same = np.ones(len(one), bool)
    left = np.flatnonzero(one != other)
    for step in range(0, 64, 8):
        beyond = np.uint64(8) * (8 - np.minimum(sizes[left] - step, 8)).astype(np.uint64)
        same[left] = (eights[one[left] + step] ^ eights[other[left] + step]) << beyond == 0
        left = left[same[left] & (sizes[left] > step + 8)]
        if not len(left):
            return same
    for at in left.tolist():
        same[at] = np.array_equal(text[one[at] : one[at] + sizes[at]], text[other[at] : other[at] + sizes[at]])
    return same


def intern(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slots, owners): the slot of every piece of ``text``, and for every slot a piece that has it, or -1."""
    keys, sizes = xxhash64(text, starts, ends), ends - starts
    mask = np.int64((1 << (2 * len(keys)).bit_length()) - 1)
    slots = (keys & np.uint64(mask)).astype(np.int64)
    owners = np.full(mask + 1, -1, np.int64)
    left = np.arange(len(keys))
    while len(left):
        wanted = slots[left]
        free = owners[wanted] < 0
        owners[wanted[free]] = left[free]
        there = owners[wanted]
        same = (keys[left] == keys[there]) & (sizes[left] == sizes[there])
        at = np.flatnonzero(same)
        same[at] = _same_bytes(text, starts[left[at]], starts[there[at]], sizes[left[at]])
        left = left[~same]
        slots[left] = (slots[left] + 1) & mask
    return slots, owners


def ngrams(found: Words, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, starts, ends) of all runs of 1 to ``longest`` words within a text, in blocks of BLOCK at most."""
    rows = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    last = found.bounds[1:][rows]
    for length in range(1, longest + 1):
        for begin in range(0, len(rows), BLOCK):
            at = np.arange(begin, min(begin + BLOCK, len(rows)))
            at = at[at + length <= last[at]]
            if len(at):
                yield rows[at], found.starts[at], found.ends[at + length - 1]
