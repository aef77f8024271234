"""A prefix tree over sorted sets, searched for sets of high Jaccard similarity."""

from __future__ import annotations

import numpy as np

from tillroll.llm.blockmax import spread

# Longer runs are cut into nodes of this many elements, so that a search can give up within them.
LONGEST_RUN = 48


class PrefixTree:
    """Sets of unsigned integers, each sorted, sharing one node for each common beginning.

    ``percent`` is the least Jaccard similarity that counts, in hundredths, and
    is tested in whole numbers.  Nodes are kept as arrays, the children of one
    next to each other, and a search takes all open nodes of a level at once.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        # Big-endian bytes sort like the arrays themselves.
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.sizes = np.array([len(sets[i]) for i in self.order])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        elements = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in self.order)])
        # Elements are numbered in their order, so a search marks its own in a table.
        self.values, self.elements = np.unique(elements, return_inverse=True)
        self.left = np.ones(len(sets), bool)
        self._grow()

    def _shared(self, a: int, b: int, depth: int) -> int:
        """Where sets ``a`` and ``b``, equal up to ``depth``, part or a node of theirs ends."""
        end = min(self.sizes[a], self.sizes[b], depth + LONGEST_RUN)
        one, two = (self.elements[self.starts[i] + depth : self.starts[i] + end] for i in (a, b))
        differ = np.flatnonzero(one != two)
        return depth + int(differ[0]) if len(differ) else int(end)

    def _grow(self) -> None:
        # Each node: first set, end of its sets, depth before and after its run, first child, end of its children.
        nodes = [[0, len(self.sizes), 0, 0, 0, 0]]
        for node in nodes:
            low, stop, _, depth, _, _ = node
            node[4] = len(nodes)
            while low < stop and self.sizes[low] == depth:
                low += 1  # these sets end here
            while low < stop:
                first, high = self.elements[self.starts[low] + depth], low + 1
                while high < stop and self.elements[self.starts[high] + depth] == first:
                    high += 1
                nodes.append([low, high, depth, self._shared(low, high - 1, depth), 0, 0])
                low = high
            node[5] = len(nodes)
        self.low, self.high, self.before, self.depth, self.child, self.stop = np.array(nodes).T
        spans = np.append(self.sizes, 0)
        pairs = np.stack([self.low, self.high], axis=1).ravel()
        self.least = np.minimum.reduceat(spans, pairs)[::2] if len(self.sizes) else self.low
        self.most = np.maximum.reduceat(spans, pairs)[::2] if len(self.sizes) else self.low

    def _needed(self, a: int, b: np.ndarray) -> np.ndarray:
        """The least overlap of sets of these sizes that makes them similar."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def similar(self, one: np.ndarray, take: bool = False) -> list[int]:
        """Positions (in the original list) of the sets left in the tree that are similar to ``one``.

        With ``take`` they leave the tree.  A subtree is given up once even all
        remaining elements could not bring its sets to the needed overlap.
        """
        size = len(one)
        known = np.searchsorted(self.values, one)
        known = known[self.values[np.minimum(known, len(self.values) - 1)] == one] if len(self.values) else known[:0]
        mine = np.zeros(len(self.values), bool)
        mine[known] = True
        left = np.concatenate([[0], np.cumsum(self.left)])
        nodes, held, found = np.arange(self.child[0], self.stop[0]), np.zeros(self.stop[0] - self.child[0], int), []
        while size and len(nodes):
            open_ = (left[self.high[nodes]] > left[self.low[nodes]]) & (100 * self.most[nodes] >= self.percent * size)
            nodes, held = nodes[open_], held[open_]
            if not len(nodes):
                break
            runs = self.depth[nodes] - self.before[nodes]
            at = self.starts[self.low[nodes]] + self.before[nodes]
            held = held + np.add.reduceat(mine[self.elements[spread(at, runs)]].astype(int), np.cumsum(runs) - runs)
            # Known elements of ``one`` behind the run; unknown ones are in no set.
            rest = len(known) - np.searchsorted(known, self.elements[at + runs - 1], "right")
            rest = np.minimum(rest, self.most[nodes] - self.depth[nodes])
            open_ = held + rest >= self._needed(size, self.least[nodes])
            nodes, held = nodes[open_], held[open_]
            for node in np.flatnonzero((self.least[nodes] == self.depth[nodes]) & (held >= self._needed(size, self.depth[nodes]))):
                low, high = self.low[nodes[node]], self.high[nodes[node]]
                ended = low + np.flatnonzero((self.sizes[low:high] == self.depth[nodes[node]]) & self.left[low:high])
                found += ended.tolist()
            children = self.stop[nodes] - self.child[nodes]
            nodes, held = spread(self.child[nodes], children), np.repeat(held, children)
        if take:
            self.left[found] = False
        return [self.order[i] for i in found]


def similar_groups(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first position of its group; groups join all chains of similar sets."""
    tree = PrefixTree(sets, percent)
    group = [-1] * len(sets)
    for start in range(len(sets)):
        if group[start] >= 0:
            continue
        group[start] = start
        waiting = [start, *tree.similar(sets[start], take=True)]
        for i in waiting:
            group[i] = start
            if i != start:
                waiting += tree.similar(sets[i], take=True)
    return group
