"""An inverted index that bounds the scores of whole blocks of entries before opening them."""

from __future__ import annotations

import numpy as np

BLOCK = 64


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the runs that begin at ``starts`` and have ``sizes``."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class BlockMaxIndex:
    """Weights of (term, entry) pairs; entries are numbered from 0 and lie in blocks of ``BLOCK``."""

    def __init__(self, term: np.ndarray, entry: np.ndarray, weight: np.ndarray, terms: int, entries: int):
        order = np.lexsort((entry, term))
        term, self.entry, self.weight = term[order], entry[order], weight[order]
        self.entries, self.blocks = entries, -(-entries // BLOCK)
        self.cuts = np.searchsorted(term, np.arange(terms + 1))
        pair = term * (self.blocks + 1) + self.entry // BLOCK
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        self.block = self.entry[first] // BLOCK
        self.highest = np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.block_cuts = np.searchsorted(first, self.cuts)

    def bounds(self, terms: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """For each block, what no entry in it can exceed for a query of these distinct terms."""
        sizes = self.block_cuts[terms + 1] - self.block_cuts[terms]
        at = spread(self.block_cuts[terms], sizes)
        return np.bincount(self.block[at], self.highest[at] * np.repeat(factors, sizes), minlength=self.blocks)

    def scores(self, terms: np.ndarray, factors: np.ndarray, opened: np.ndarray) -> np.ndarray:
        """The exact score of every entry in the blocks marked in ``opened``, and 0 for all others."""
        sizes = self.cuts[terms + 1] - self.cuts[terms]
        at = spread(self.cuts[terms], sizes)
        factors = np.repeat(factors, sizes)
        inside = opened[self.entry[at] // BLOCK]
        at = at[inside]
        return np.bincount(self.entry[at], self.weight[at] * factors[inside], minlength=self.entries)
