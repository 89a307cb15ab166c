"""Space cut into boxes that hold about as many points each, for searches near a point."""

from __future__ import annotations

import numpy as np


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Euclidean distances along the last axis."""
    total = np.zeros(np.broadcast_shapes(left.shape, right.shape)[:-1])
    for axis in range(left.shape[-1]):
        total += (left[..., axis] - right[..., axis]) ** 2
    return np.sqrt(total)


def best_cut(points: np.ndarray, least: int) -> tuple[int, float]:
    """The axis and value that part ``points`` with ``least`` or more on each side; axis -1 if none does.

    Of the axes that leave a quarter or more on each side, the one with the widest spread is taken.
    """
    found = []
    for axis, values in enumerate(np.sort(points, axis=0).T):
        steps = np.flatnonzero(values[1:] > values[:-1]) + 1
        if len(steps):
            at = steps[np.abs(steps - len(values) / 2).argmin()]
            side = min(at, len(values) - at)
            if side >= least:
                found.append((min(side, len(values) // 4), values[-1] - values[0], axis, values[at]))
    return max(found)[2:] if found else (-1, 0.0)


class Regions:
    """A tree of boxes, halved until each holds at most ``most`` of ``points``, but never fewer than ``least``."""

    def __init__(self, points: np.ndarray, most: int, least: int) -> None:
        edge = np.full(points.shape[1], np.inf)
        nodes, cuts = [(points, -edge, edge)], []
        for inside, low, high in nodes:
            axis, cut = best_cut(inside, least) if len(inside) > most else (-1, 0.0)
            # The two halves stand next to each other, the lower one first.
            cuts.append((axis, cut, len(nodes)))
            if axis >= 0:
                lower, upper = high.copy(), low.copy()
                lower[axis] = upper[axis] = cut
                left = inside[:, axis] < cut
                nodes += [(inside[left], low, lower), (inside[~left], upper, high)]
        self.axis, self.cut, self.halves = (np.array(x) for x in zip(*cuts))
        self.low, self.high = (np.array([node[k] for node in nodes]) for k in (1, 2))

    def __len__(self) -> int:
        return int((self.axis < 0).sum())

    def home(self, points: np.ndarray) -> np.ndarray:
        """The number of the box that each point lies in."""
        at = np.zeros(len(points), np.int64)
        while len(rows := np.flatnonzero(self.axis[at] >= 0)):
            node = at[rows]
            at[rows] = self.halves[node] + (points[rows, self.axis[node]] >= self.cut[node])
        return at

    def near(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's number with the number of each box that is no farther from it than its ``reach``."""
        row, at = np.arange(len(points)), np.zeros(len(points), np.int64)
        while (inner := self.axis[at] >= 0).any():
            halves = self.halves[at[inner]]
            row = np.concatenate([row[~inner], row[inner], row[inner]])
            at = np.concatenate([at[~inner], halves, halves + 1])
            closest = np.clip(points[row], self.low[at], self.high[at])
            within = distances(points[row], closest) <= reach[row]
            row, at = row[within], at[within]
        return row, at
