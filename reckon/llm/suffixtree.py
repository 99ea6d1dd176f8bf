"""How far two places of a sequence agree, from suffix trees.

``SuffixTree`` builds Ukkonen's tree of a sequence of whole numbers, walks it
once (an Euler tour) and answers pairs of places: the length on which the
suffixes agree is the depth of their leaves' lowest common ancestor, the least
depth on the tour between them.
"""

from __future__ import annotations

import numpy as np


def _built(symbols: list[int], alphabet: int) -> tuple[list[int], list[int], dict[int, int]]:
    """(begins, ends, children) of Ukkonen's tree: node k's edge holds symbols begins[k] to ends[k].

    Node 0 is the root.  ``children`` leads from node * alphabet + symbol to a
    node; leaves end at the end of the sequence, whose last symbol occurs once.
    """
    size = len(symbols)
    begins, ends, links, children = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for place, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = place
            key = node * alphabet + symbols[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(begins)
                begins.append(place)
                ends.append(size)
                links.append(0)
                if unlinked:
                    links[unlinked] = node
                unlinked = 0
            else:
                begin = begins[child]
                reach = min(ends[child], place + 1) - begin
                if length >= reach:
                    node, edge, length = child, edge + reach, length - reach
                    continue
                if symbols[begin + length] == symbol:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                split = len(begins)
                begins += (begin, place)
                ends += (begin + length, size)
                links += (0, 0)
                begins[child] = begin + length
                children[key] = split
                children[split * alphabet + symbol] = split + 1
                children[split * alphabet + symbols[begin + length]] = child
                if unlinked:
                    links[unlinked] = split
                unlinked = split
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = place - waiting + 1
    return begins, ends, children


class SuffixTree:
    """Agreement of suffixes of ``symbols``, an array of numbers from 0."""

    def __init__(self, symbols: np.ndarray):
        # The end is smaller than every symbol and occurs once.
        closed = [*(symbols + 1).tolist(), 0]
        alphabet = max(closed) + 1
        begins, ends, children = _built(closed, alphabet)
        keys = np.fromiter(children, np.int64, len(children))
        below = np.fromiter(children.values(), np.int64, len(children))
        order = np.argsort(keys)
        parents, below = keys[order] // alphabet, below[order].tolist()
        first = np.searchsorted(parents, np.arange(len(begins) + 1)).tolist()
        self._walk(len(closed), begins, ends, below, first)

    def _walk(self, size: int, begins: list[int], ends: list[int], below: list[int], first: list[int]) -> None:
        """Tour the tree with children in order of their symbols."""
        tour, leaves, seen = [0], [], []
        upcoming = first[:-1]
        path, depths = [0], [0]
        while path:
            node = path[-1]
            if upcoming[node] < first[node + 1]:
                child = below[upcoming[node]]
                upcoming[node] += 1
                depth = depths[-1] + ends[child] - begins[child]
                if first[child] == first[child + 1]:
                    leaves.append(size - depth)
                    seen.append(len(tour))
                    tour += (depth, depths[-1])
                else:
                    path.append(child)
                    depths.append(depth)
                    tour.append(depth)
            else:
                path.pop()
                depths.pop()
                if path:
                    tour.append(depths[-1])
        self._depths = np.array(tour)
        self._seen = np.empty(size, np.int64)
        self._seen[leaves] = seen
        #: The place of every suffix in their sorted order; of two that agree to the end, the shorter comes first.
        self.ranks = np.empty(size, np.int64)
        self.ranks[leaves] = np.arange(size)

    def agreement(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """On how many symbols the suffixes that start at ``one`` and at other places ``other`` agree.

        The least depth of every stretch of the tour is that of two overlapping
        stretches whose length is a power of two.  One such length is held at a time.
        """
        begins, ends = np.sort([self._seen[one], self._seen[other]], axis=0)
        level = np.frexp(ends - begins + 1)[1] - 1
        found = np.empty(len(begins), np.int64)
        least = self._depths
        for step in range(level.max(initial=-1) + 1):
            at = np.flatnonzero(level == step)
            found[at] = np.minimum(least[begins[at]], least[ends[at] - (1 << step) + 1])
            least = np.minimum(least[: -(1 << step)], least[1 << step :])
        return found
