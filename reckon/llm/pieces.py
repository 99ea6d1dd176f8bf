"""From pieces of text to token ids, one distinct piece at a time.

Byte-level vocabularies first split a text by a pattern and then encode every
piece by itself.  Most pieces of a batch of texts are repeats, so each distinct
piece is encoded once and its ids are copied to all places where it occurs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# How the public byte-level vocabularies split a text.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def split_pieces(text: Column, pattern: str = PATTERN) -> Column:
    r"""Every match of the pattern, in order; ``\s`` covers all white space of Unicode."""
    return F.regexp_extract_all(text, F.lit(f"(?U){pattern}"), F.lit(0))


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i] : starts[i] + lengths[i]]`` for each i of ``which``, joined."""
    count = lengths[which]
    ends = np.cumsum(count)
    if not len(ends):
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts[which] - ends + count, count)]


def encode_pieces(rows: pa.Array, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """The ids of each row of pieces as little-endian unsigned 32-bit integers.

    ``encode`` takes distinct pieces and returns all their ids in one array
    and the number of ids of each.
    """
    coded = rows.flatten().dictionary_encode()
    ids, lengths = encode(coded.dictionary)
    starts = np.cumsum(lengths) - lengths
    which = coded.indices.to_numpy(zero_copy_only=False)
    ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return gather_rows(ids.astype("<u4"), starts, lengths, [which[a:b] for a, b in zip(np.append(0, ends), ends)])


def gather_rows(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: list[np.ndarray]) -> pa.Array:
    """``gather`` for each row, as a binary array that is filled in place."""
    ends = np.cumsum([0, *(int(lengths[row].sum()) for row in rows)])
    joined = np.empty(ends[-1], values.dtype)
    for row, start, end in zip(rows, ends, ends[1:]):
        joined[start:end] = gather(values, starts, lengths, row)
    offsets = (ends * values.itemsize).astype(np.int64)
    binary = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(joined)])
    return binary.cast(pa.binary())
