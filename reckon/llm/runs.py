"""Finding and collapsing periodic runs: stretches in which the same words come again and again.

A run repeats some words, its root, several times.  Among the rotations of the
root one is a Lyndon word, smaller than all its own suffixes, in one of the two
orders of the vocabulary; it is the longest Lyndon word that starts there.  So
the longest Lyndon words of all places name every possible run, and how far
text agrees with itself one period later, in both directions, gives its extent.
Suffix trees of the words and of their reversal answer that.

Every stretch of ``SIEVE`` words in a run occurs several times.  Words outside such
stretches belong to no run and are set aside first, which leaves little of usual prose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.llm.suffixtree import SuffixTree
from reckon.llm.texts import whole_text

SIEVE = 3
LEAST_LENGTH = 6
LEAST_PERIODS = 4


def _next_smaller(ranks: list[int]) -> list[int]:
    """For every place the next one with a smaller value, or the length."""
    found, waiting = [len(ranks)] * len(ranks), []
    for place, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            found[waiting.pop()] = place
        waiting.append(place)
    return found


def _candidates(segment: np.ndarray, least_length: int, least_periods: int) -> np.ndarray:
    """(start, length, period) of every run of a sequence, by start, then period."""
    none = np.empty((0, 3), np.int64)
    size = len(segment)
    tree = SuffixTree(segment)
    ranks = tree.ranks[:size]
    start = np.tile(np.arange(size), 2)
    after = np.array(_next_smaller(ranks.tolist()) + _next_smaller((-ranks).tolist()))
    start, after = start[after < size], after[after < size]
    period = after - start
    ahead = tree.agreement(start, after)
    # From the first Lyndon root of a run on, all but the last two periods agree with what follows.
    if not (ahead > (least_periods - 2) * period).any():
        return none
    behind = np.zeros(len(start), np.int64)
    inner = np.flatnonzero(start > 0)
    behind[inner] = SuffixTree(segment[::-1]).agreement(size - start[inner], size - after[inner])
    length = ahead + behind + period
    runs = np.column_stack([start - behind, period, length])[length >= np.maximum(least_length, least_periods * period)]
    return np.unique(runs, axis=0)[:, [0, 2, 1]]


def _renumbered(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _segments(ids: np.ndarray, least_length: int, least_periods: int) -> list[tuple[int, int]]:
    """(begin, end) of the stretches outside which no run can lie."""
    # A run of single words holds a stretch as often as it has words, any other once in every period but the last.
    often = min(least_periods - 1, max(least_length, least_periods) - SIEVE + 1)
    segments = [(0, len(ids))]
    open_ids = np.bincount(ids, minlength=1)[ids] >= least_periods
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], open_ids, [False]]).astype(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        wide = ends - begins >= least_length
        now = list(zip(begins[wide].tolist(), ends[wide].tolist()))
        if now == segments or not now or often < 2:
            return now
        segments, open_ids = now, np.zeros(len(ids), bool)
        # Number the short stretches of words within each segment and keep those that come often enough.
        starts = np.concatenate([np.arange(begin, end - SIEVE + 1) for begin, end in now])
        stretch = np.repeat(np.arange(len(now)), [end - begin - SIEVE + 1 for begin, end in now])
        for offset in range(SIEVE):
            stretch = _renumbered(stretch * (len(ids) + 1) + ids[starts + offset])
        kept = starts[np.bincount(stretch)[stretch] >= often]
        for offset in range(SIEVE):
            open_ids[kept + offset] = True


def periodic_runs(words: list, least_length: int = LEAST_LENGTH, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a list of words, by start, then period.

    A run is a stretch whose smallest period is ``period``, that has at least
    ``least_length`` words and ``least_periods`` (two or more) periods, and that
    no neighbouring word extends.
    """
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    found = []
    for begin, end in _segments(ids, least_length, least_periods):
        runs = _candidates(_renumbered(ids[begin:end]), least_length, least_periods)
        found += [(begin + start, length, period) for start, length, period in runs.tolist()]
    return found


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods; of equal ones the first, then that with the shortest period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run holds after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [word for word, covered in zip(words, np.cumsum(change).tolist()) if not covered]


def collapse_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``docs`` with n_runs, start, length, period, runs and collapsed for every row.

    ``runs`` lists every run of the text as a line ``start,length,period``,
    counted in words from 0, by start, then period.  start, length and period
    are those of the run with the most periods (ties: the first, then the
    shortest period), null without runs.  ``collapsed`` holds the words outside
    repetitions, joined by one space.  Null and empty texts have no words and no
    runs.  Rows are judged one by one, so repeated rows and ids and rows without
    id change nothing.  Columns of ``docs`` named like a result column are
    replaced by it.
    """
    new = {"n_runs": "long", "start": "long", "length": "long", "period": "long", "runs": "string", "collapsed": "string"}

    @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in new.items()))
    def judged(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = text.as_buffer().to_pybytes().split()
            runs = periodic_runs(words, least_length, least_periods)
            lines = "".join("%d,%d,%d\n" % run for run in runs)
            rows.append((len(runs), *(strongest(runs) or (None,) * 3), lines, b" ".join(collapse(words, runs))))
        columns = list(zip(*rows)) or [[]] * len(new)
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
        return pa.StructArray.from_arrays([*arrays[:-1], arrays[-1].cast(pa.string())], list(new))

    return docs.drop(*new).withColumn("_judged", judged(whole_text())).select("*", "_judged.*").drop("_judged")
