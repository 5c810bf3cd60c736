"""Similarity join of a few thousand sets in memory, along a prefix tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class PrefixTree:
    """Sets as paths of a trie over one global order of their elements, the commonest first.

    Sorting the paths lays the trie out: neighbours share the path up to their first difference.
    Walking it in that order, the overlap of a shared path with every set is counted once for
    all the sets below it.
    """

    def __init__(self, sets: list[np.ndarray]):
        lengths = np.array([len(x) for x in sets], np.int64)
        elements, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(elements), np.int64)
        rank[np.lexsort((elements, -counts))] = np.arange(len(elements))
        codes = rank[codes]
        owner = np.repeat(np.arange(len(sets)), lengths)
        by_element = np.argsort(codes, kind="stable")
        self._holders = owner[by_element]
        self._first = np.searchsorted(codes[by_element], np.arange(len(elements) + 1))
        ends = np.cumsum(lengths)
        self.paths = [np.sort(codes[end - n : end]) for n, end in zip(lengths, ends, strict=True)]
        self.lengths = lengths
        self.order = sorted(range(len(sets)), key=lambda i: self.paths[i].astype(">u4").tobytes())
        shared = [self._shared(a, b) for a, b in zip(self.order, self.order[1:])]
        #: Length of the path that each set, in order, shares with the one before; 0 at both ends.
        self.shared = [0, *shared, 0]

    def _shared(self, a: int, b: int) -> int:
        x, y = self.paths[a], self.paths[b]
        n = min(len(x), len(y))
        differ = np.flatnonzero(x[:n] != y[:n])
        return int(differ[0]) if len(differ) else n

    def overlap(self, path: np.ndarray) -> np.ndarray:
        """How many elements of a stretch of path each set holds."""
        first, last = self._first[path], self._first[path + 1]
        sizes = last - first
        at = np.arange(sizes.sum()) + np.repeat(first - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        return np.bincount(self._holders[at], minlength=len(self.paths))


def similar_sets(
    sets: list[np.ndarray], totals: np.ndarray, percent: int, left: int | None = None
) -> Iterator[tuple[int, int]]:
    """Links that connect all sets whose Jaccard similarity is ``percent`` or more, directly or by a chain.

    ``totals`` are the full set sizes; ``sets`` may leave out elements that no other set has.
    With ``left``, only pairs of one of the first ``left`` sets and a later one are compared.
    Sets that a chain of links connects already are not compared again, so a group of many near
    copies costs about one comparison each.  A subtree is skipped when no set outside its own
    connected part can still reach the needed overlap with what is left of the longest path.
    """
    tree = PrefixTree(sets)
    n = len(sets)
    label = np.arange(n)
    side = np.arange(n) >= (n if left is None else left)

    def reachable(overlap: np.ndarray, rest: int, total: int) -> np.ndarray:
        """Sets that may still be similar: intersection >= p * union, where union = a + b - intersection."""
        return (100 + percent) * (overlap + rest) >= percent * (total + totals)

    stack = [(0, np.zeros(n, np.int64))]
    skipped = 0
    for place, i in enumerate(tree.order):
        before, after = tree.shared[place], tree.shared[place + 1]
        if skipped:
            skipped -= 1
            continue
        while stack[-1][0] > before:
            stack.pop()
        depth, overlap = stack[-1]
        path = tree.paths[i]
        if after > depth:
            overlap = overlap + tree.overlap(path[depth:after])
            depth = after
            stack.append((depth, overlap))
            end = place + 1
            while end < n and tree.shared[end] >= depth:
                end += 1
            below = tree.order[place:end]
            may = reachable(overlap, int(tree.lengths[below].max()) - depth, int(totals[below].min()))
            if (label[may] == label[i]).all() and (label[below] == label[i]).all():
                skipped = len(below) - 1
                continue
        others = label != label[i]
        if left is not None:
            others &= side != side[i]
        if not (others & reachable(overlap, len(path) - depth, totals[i])).any():
            continue
        overlap = overlap + tree.overlap(path[depth:])
        for j in np.flatnonzero(others & reachable(overlap, 0, totals[i])):
            if label[j] != label[i]:
                yield i, int(j)
                label[label == label[j]] = label[i]
