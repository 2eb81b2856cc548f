"""Longest common extensions of many pairs of places in one long sequence.

The sequence is parsed by recompression: steps that replace every block of equal
symbols by one symbol take turns with steps that replace pairs of neighbours, until
one symbol is left. Equal stretches are parsed alike except near their ends, so two
places are compared by climbing the levels while they agree and descending where they
differ. All pairs take each level together, as NumPy arrays. Answers are exact: a
difference only counts once it is found between the symbols of the sequence itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Level:
    symbols: np.ndarray  # one number per symbol; equal symbols stand for equal stretches
    length: np.ndarray   # how many places of the sequence each symbol covers
    parent: np.ndarray   # place of the symbol of the next level that covers this one
    first: np.ndarray    # whether the symbol is the first one under its parent
    left: np.ndarray     # symbols from here to the end of the parent's stretch


def _next(symbols: np.ndarray, heads: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, int]:
    """Number the symbols of the next level by the symbol at each head and ``second``."""
    keys = symbols[heads] * (int(second.max()) + 1) + second
    names, numbers = np.unique(keys, return_inverse=True)
    return numbers, len(names)


class Grammar:
    """Levels over ``sequence``, whose last symbol must occur nowhere else."""

    def __init__(self, sequence: np.ndarray):
        symbols = np.unique(sequence, return_inverse=True)[1]
        length, kinds, blocks = np.ones(len(symbols), np.int64), int(symbols.max()) + 1, True
        rng = np.random.default_rng(1)
        self.levels: list[Level] = []
        while len(symbols) > 1:
            first = np.ones(len(symbols), bool)
            if blocks:
                first[1:] = symbols[1:] != symbols[:-1]
            else:
                side = rng.integers(0, 2, kinds, np.int8)[symbols]
                first[1:] = (side[:-1] != 0) | (side[1:] != 1)
            heads = np.flatnonzero(first)
            ends = np.append(heads[1:], len(symbols))
            parent = np.cumsum(first) - 1
            self.levels.append(Level(symbols, length, parent, first, ends[parent] - np.arange(len(symbols))))
            second = ends - heads if blocks else np.where(ends - heads == 2, symbols[ends - 1] + 1, 0)
            symbols, kinds = _next(symbols, heads, second)
            length, blocks = np.add.reduceat(length, heads), not blocks
        self.heads = [np.flatnonzero(level.first) for level in self.levels]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Per pair of different places, how many symbols from ``a`` on equal those from ``b`` on."""
        a, b = a.copy(), b.copy()
        total, stopped = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        active = np.arange(len(a))
        for height, level in enumerate(self.levels):
            # Go on along this level until both places begin a symbol of the next one.
            walking = active[~(level.first[a[active]] & level.first[b[active]])]
            while len(walking):
                walking, differ = self._step(level, height, a, b, total, walking)
                stopped[differ] = height
                active = np.setdiff1d(active, differ, assume_unique=True)
                walking = walking[~(level.first[a[walking]] & level.first[b[walking]])]
            stopped[active] = height
            if not len(active):
                break
            if height + 1 < len(self.levels):
                a[active], b[active] = level.parent[a[active]], level.parent[b[active]]
        order = np.argsort(-stopped, kind="stable")
        reached = np.searchsorted(-stopped[order], -np.arange(len(self.levels)), side="right")
        for height in range(int(stopped.max(initial=0)), -1, -1):
            here = order[:reached[height]]  # all that stopped at this level or above
            walking = here
            while len(walking):
                walking, _ = self._step(self.levels[height], height, a, b, total, walking)
            if height:
                a[here], b[here] = self.heads[height - 1][a[here]], self.heads[height - 1][b[here]]
        return total

    def _step(self, level: Level, height: int, a, b, total, walking) -> tuple[np.ndarray, np.ndarray]:
        """Move pairs with equal symbols on, through a whole block at once; return them
        and those that differ."""
        x, y = a[walking], b[walking]
        equal = level.symbols[x] == level.symbols[y]
        same, x, y = walking[equal], x[equal], y[equal]
        step = np.minimum(level.left[x], level.left[y]) if height % 2 == 0 else 1
        total[same] += level.length[x] * step
        a[same], b[same] = x + step, y + step
        return same, walking[~equal]
