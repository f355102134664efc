"""Hashing directions by the cells of the lattice E8.

A table turns a vector by a random rotation, keeps some groups of eight coordinates and
decodes each group to its nearest lattice point. Vectors that differ little mostly share a
cell, or lie in cells that touch. A cell touches 240 others, one for each shortest lattice
vector, and the likeliest are those that the vector leans towards.
"""

from __future__ import annotations

import itertools

import numpy as np

from cofriends.llm.words import mixed

#: The shortest vectors of E8: two coordinates of one, or eight halves with an even number of minus signs.
STEPS = np.array(
    [
        [a if k == i else b if k == j else 0.0 for k in range(8)]
        for i, j in itertools.combinations(range(8), 2)
        for a, b in itertools.product((1.0, -1.0), repeat=2)
    ]
    + [s for s in itertools.product((0.5, -0.5), repeat=8) if np.prod(s) > 0]
)


def _even_points(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of an even sum."""
    near = np.rint(x)
    worst = np.abs(x - near).argmax(axis=-1)[..., None]
    off = np.take_along_axis(x - near, worst, -1)
    other = np.take_along_axis(near, worst, -1) + np.where(off >= 0, 1.0, -1.0)
    moved = near.copy()
    np.put_along_axis(moved, worst, other, -1)
    return np.where((near.sum(axis=-1) % 2 != 0)[..., None], moved, near)


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row of eight coordinates."""
    whole, half = _even_points(x), _even_points(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=-1) < ((x - whole) ** 2).sum(axis=-1)
    return np.where(closer[..., None], half, whole)


class LatticeTables:
    """Several tables of cells for unit vectors of ``size`` coordinates.

    ``cell`` is the width of a cell in units of an average rotated coordinate.
    """

    def __init__(self, size: int, tables: int, groups: int, cell: float, probes: int, seed: int = 8):
        drawn = np.random.Generator(np.random.PCG64(seed))
        width = 8 * groups
        self.tables, self.groups, self.probes = tables, groups, probes
        full = [np.linalg.qr(drawn.normal(size=(max(size, width), width)))[0][:size] for _ in range(tables)]
        self.turns = np.concatenate([turn[:, :width] for turn in full], axis=1) * np.sqrt(size) / cell
        self.shifts = drawn.random(tables * width)
        self.odd = drawn.integers(0, 1 << 62, (tables, width), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def cells(self, units: np.ndarray) -> np.ndarray:
        """For each vector and table, the number of its own cell, then those of the likeliest neighbouring cells."""
        x = (units @ self.turns + self.shifts).reshape(len(units), self.tables, self.groups, 8)
        points = nearest_points(x)
        doubled = (2 * points).astype(np.int64).reshape(len(units), self.tables, -1).view(np.uint64)
        own = (doubled * self.odd).sum(axis=-1, dtype=np.uint64)
        found = [own]
        if self.probes:
            leaning = ((x - points) @ STEPS.T).reshape(len(units), self.tables, -1)
            best = np.argpartition(-leaning, self.probes, axis=-1)[..., : self.probes]
            step = (2 * STEPS).astype(np.int64).view(np.uint64)
            moves = np.einsum("sk,tgk->tgs", step, self.odd.reshape(self.tables, self.groups, 8)).reshape(self.tables, -1)
            found += [own + moves[np.arange(self.tables), best[..., p]] for p in range(self.probes)]
        return mixed(np.stack(found, axis=-1) + np.arange(self.tables, dtype=np.uint64)[:, None] * self.odd[0, 0])
