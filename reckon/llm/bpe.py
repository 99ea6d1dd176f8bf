"""Byte-level BPE encoding by replaying the merges over a whole batch of words.

All distinct words of a batch are laid out as one sequence of byte tokens.  An
inverted index leads from each merge to the positions where its pair stands.
The merges are applied in rank order, each to all its positions at once; only
the neighbours of a merged pair are looked up again and enter the index.  This
gives what encoding every word by itself gives, for the cost of one replay.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.llm.pieces import PATTERN, encode_pieces, gather_rows, split_pieces
from reckon.llm.texts import whole_text


class Vocabulary:
    """Tokens by rank, and the rank that every pair of tokens merges into."""

    def __init__(self, tokens: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.size = len(tokens)
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        merges = sorted(
            (ranks[token[:cut]] * self.size + ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        self.pairs, self.merged = np.array(merges, np.int64).reshape(-1, 2).T.copy()

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that each pair merges into, or ``size`` if it doesn't merge."""
        if not len(self.pairs):
            return np.full(len(left), self.size)
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], self.size)


def read_vocabulary(path: str) -> Vocabulary:
    """A vocabulary from lines of a base64 token and its rank, at a path on the driver's machine."""
    with open(path, "rb") as lines:
        ranked = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines)]
    return Vocabulary([token for _, token in sorted(ranked)])


def replay_merges(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the distinct, non-empty ``words`` in one array, and the number of ids of each."""
    words = words.cast(pa.large_binary())
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    letters = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    starts = offsets[:-1] - offsets[0]
    # One place more at the end, which stands for "no neighbour" from both sides.
    end = len(letters)
    token = np.append(vocabulary.letters[letters], -1)
    after = np.arange(1, end + 2, dtype=np.int32)
    before = np.arange(-1, end, dtype=np.int32)
    after[starts[1:] - 1] = end
    after[end - 1 :] = end
    before[starts] = end

    positions = defaultdict(list)
    ranks: list[int] = []

    def index(places: np.ndarray) -> None:
        places = places[(places != end)]
        places = places[after[places] != end]
        found = vocabulary.merges(token[places], token[after[places]])
        order = np.argsort(found, kind="stable")
        order = order[: np.searchsorted(found[order], vocabulary.size)]
        found, places = found[order], places[order]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        for rank, start, stop in zip(found[np.append(0, cuts)].tolist() if len(found) else (), [0, *cuts.tolist()], [*cuts.tolist(), len(found)]):
            if rank not in positions:
                heapq.heappush(ranks, rank)
            positions[rank].append(places[start:stop])

    index(np.arange(end))
    while ranks:
        rank = heapq.heappop(ranks)
        chunks = positions.pop(rank)
        places = np.unique(np.concatenate(chunks)) if len(chunks) > 1 else np.sort(chunks[0])
        # Earlier merges may have taken either side of a pair.
        places = places[(token[places] >= 0) & (after[places] != end)]
        places = places[vocabulary.merges(token[places], token[after[places]]) == rank]
        if not len(places):
            continue
        # Of pairs that overlap in a run, the first, third, ... merge.
        chained = np.append(False, after[places[:-1]] == places[1:])
        if chained.any():
            count = np.arange(len(places))
            places = places[(count - np.maximum.accumulate(np.where(chained, 0, count))) % 2 == 0]
        second = after[places]
        token[places] = rank
        token[second] = -1
        after[places] = after[second]
        before[after[second]] = places
        index(np.unique(np.concatenate([before[places], places])))

    left = token[:-1] >= 0
    return token[:-1][left], np.add.reduceat(left, starts, dtype=np.int64)


def encode(docs: DataFrame, vocabulary: Vocabulary, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``ids``: the token ids of the whole text as little-endian unsigned 32-bit integers.

    Special tokens have no meaning in a text.  A null or empty text has no
    ids.  A column of ``docs`` named ids is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def to_ids(rows: pa.Array) -> pa.Array:
        return encode_pieces(rows, lambda words: replay_merges(words, shared.value))

    return docs.withColumn("ids", to_ids(split_pieces(whole_text(), pattern)))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ``ids`` stand for; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def to_bytes(rows: pa.Array) -> pa.Array:
        known = shared.value
        rows = [np.frombuffer(row.as_buffer() or b"", "<u4") for row in rows]
        return gather_rows(known.bytes, known.starts, known.lengths, rows)

    return encoded.withColumn("decoded", to_bytes("ids"))
