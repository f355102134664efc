"""A two-level tree of split points that tells which parts of a set a search can leave out.

Every node has several split points, and a vector belongs to the nearest. Each split point
keeps the range of distances from it to the vectors of every sibling's subtree. A search for
vectors at a certain distance leaves out each subtree whose range does not meet the ring that
the triangle inequality allows around a split point.
"""

from __future__ import annotations

import numpy as np

#: What rounding may add to a distance, as a share of it.
SLACK = 1e-9


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``x`` to all of ``points``."""
    squares = (x**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * x @ points.T
    return np.sqrt(np.maximum(squares, 0))


class SplitTree:
    """Split points chosen from a sample; leaves are numbered ``first split * ways + second split``."""

    def __init__(self, sample: np.ndarray, ways: int = 8):
        self.ways = ways
        if not len(sample):
            sample = np.zeros((1, sample.shape[1]))
        self.first = np.resize(sample, (ways, sample.shape[1]))
        nearest = distances(sample, self.first).argmin(axis=1)
        members = [sample[nearest == i] if (nearest == i).any() else self.first[i : i + 1] for i in range(ways)]
        self.second = np.concatenate([np.resize(m[::-1], (ways, sample.shape[1])) for m in members])
        # Lowest and highest distance from each split point to each sibling's subtree, and squared lengths by leaf.
        self.sizes = (ways**2, ways**3, ways**2)
        self.low, self.high = np.full(sum(self.sizes), np.inf), np.full(sum(self.sizes), -np.inf)

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaf of each vector, and its distances to the first split points and to those of its branch."""
        far, near = distances(x, self.first), distances(x, self.second).reshape(len(x), self.ways, self.ways)
        branch = far.argmin(axis=1)
        near = near[np.arange(len(x)), branch]
        return branch * self.ways + near.argmin(axis=1), far, near

    def add(self, x: np.ndarray) -> np.ndarray:
        """Widen the ranges by these vectors and return their leaves."""
        leaf, far, near = self.place(x)
        branch, twig, points = leaf // self.ways, leaf % self.ways, np.arange(self.ways)
        keys = (
            points * self.ways + branch[:, None],
            self.sizes[0] + (branch[:, None] * self.ways + points) * self.ways + twig[:, None],
            self.sizes[0] + self.sizes[1] + leaf[:, None],
        )
        for key, value in zip(keys, (far, near, (x**2).sum(axis=1)[:, None]), strict=True):
            np.minimum.at(self.low, key, value)
            np.maximum.at(self.high, key, value)
        return leaf

    def reached(self, x: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        """Whether each leaf may hold a vector whose inner product with ``x`` lies between two bounds: rows by leaves."""
        k = self.ways
        cuts = np.cumsum(self.sizes)[:2]
        (far_low, near_low, least), (far_high, near_high, most) = np.split(self.low, cuts), np.split(self.high, cuts)
        # The squared distance is both squared lengths less twice the inner product.
        own = (x**2).sum(axis=1)[:, None]
        outer = own + most - 2 * lowest[:, None]
        possible = (outer >= -SLACK * own) & np.isfinite(most)
        outer = np.sqrt(np.maximum(np.where(possible, outer, 0), 0)).reshape(-1, k, k)
        inner = np.sqrt(np.maximum(np.where(possible, own + least - 2 * highest[:, None], 0), 0)).reshape(-1, k, k)

        def meets(to: np.ndarray, inner: np.ndarray, outer: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """Split points are the last axis but one, their siblings' subtrees the last."""
            to, inner, outer = to[..., :, None], inner[..., None, :], outer[..., None, :]
            slack = SLACK * (1 + to + np.where(np.isfinite(outer), outer, 0))
            ring_low, ring_high = np.maximum(to - outer, inner - to) - slack, to + outer + slack
            return ((ring_low <= high) & (ring_high >= low)).all(axis=-2)

        far = meets(distances(x, self.first), inner.min(axis=2), outer.max(axis=2), far_low.reshape(k, k), far_high.reshape(k, k))
        to = distances(x, self.second).reshape(-1, k, k)
        near = meets(to, inner, outer, near_low.reshape(k, k, k), near_high.reshape(k, k, k))
        return possible & (far[:, :, None] & near).reshape(len(x), -1)
