"""Metric trees over points, grown from the middle out, that assign points to centres without looking at each one.

About the square root of all points become anchors, each owning the points
nearest to it.  Their balls are joined upwards, the pair with the smallest joint
ball first, and each anchor's own points are divided downwards in the same way.
Every ball remembers how many points it holds and their sum.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Balls of at most this many points are not divided.
LEAF = 64


class Balls(NamedTuple):
    """A tree: its points in order, so that each ball is a stretch of them, and the balls, the largest first."""

    points: np.ndarray
    order: np.ndarray  # the row that each point came from
    begin: np.ndarray
    end: np.ndarray
    halves: np.ndarray  # numbers of the two balls inside, or -1
    sums: np.ndarray
    radius: np.ndarray


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def _anchored(x: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The rows by nearest anchor; each new anchor is the point furthest from the one that owns it."""
    mine = x[rows]
    owner, apart = np.zeros(len(rows), np.int64), _squares(mine, mine[0])
    anchors = 1
    while anchors**2 < len(rows) and apart[far := apart.argmax()] > 0:
        new = _squares(mine, mine[far])
        nearer = new < apart
        owner[nearer], apart[nearer] = anchors, new[nearer]
        anchors += 1
    return [rows[owner == i] for i in range(anchors)]


def _joined(x: np.ndarray, groups: list[np.ndarray]):
    """Nested pairs of groups, joining the two with the smallest joint ball until one is left."""
    balls = list(groups)
    centre = np.array([x[g].mean(0) for g in groups])
    radius = np.array([np.sqrt(_squares(x[g], c).max()) for g, c in zip(groups, centre)])
    size = np.array([len(g) for g in groups], float)
    across = np.sqrt(_squares(centre[:, None], centre)) + radius[:, None] + radius
    np.fill_diagonal(across, np.inf)
    for _ in groups[1:]:
        i, j = divmod(int(across.argmin()), len(groups))
        balls[i] = balls[i], balls[j]
        middle = (centre[i] * size[i] + centre[j] * size[j]) / (size[i] + size[j])
        radius[i] = max(np.sqrt(_squares(middle, centre[k])) + radius[k] for k in (i, j))
        centre[i], size[i] = middle, size[i] + size[j]
        across[j], across[:, j] = np.inf, np.inf
        gone = np.isinf(across[i])
        across[i] = across[:, i] = np.where(gone, np.inf, np.sqrt(_squares(centre, middle)) + radius + radius[i])
    return balls[i]


def grow(points: np.ndarray) -> Balls:
    """The tree of at least one point with whole-numbered coordinates."""
    x = points.astype(np.float64)
    order, spans, halves = [], [], []
    placed = 0

    def place(ball) -> int:
        nonlocal placed
        number = len(spans)
        spans.append((placed, 0))
        halves.append((-1, -1))
        if isinstance(ball, np.ndarray):
            groups = _anchored(x, ball) if len(ball) > LEAF else [ball]
            if len(groups) == 1:
                order.append(ball)
                placed += len(ball)
            else:
                ball = _joined(x, groups)
        if isinstance(ball, tuple):
            halves[number] = place(ball[0]), place(ball[1])
        spans[number] = spans[number][0], placed
        return number

    place(np.arange(len(points)))
    order = np.concatenate(order)
    begin, end = np.array(spans).T
    points = points[order]
    running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), points.cumsum(0)])
    sums, size = running[end] - running[begin], end - begin
    starts = size.cumsum() - size
    inside = np.arange(size.sum()) + np.repeat(begin - starts, size)
    apart = _squares(x[order][inside], np.repeat(sums / size[:, None], size, axis=0))
    return Balls(points, order, begin, end, np.array(halves), sums, np.sqrt(np.maximum.reduceat(apart, starts)))


def assign(tree: Balls, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centre of every point, the first of equally near ones.

    A ball starts with the centres that were still possible for the ball around
    it, and drops those that another centre beats at every place inside.  With
    one left, all its points belong to that centre.  Returns the centre of each
    point in tree order, and each centre's sum and number of points.
    """
    owner = np.empty(len(tree.points), np.int64)
    sums, counts = np.zeros(centres.shape, np.int64), np.zeros(len(centres), np.int64)
    centres = centres.astype(np.float64)
    between = np.sqrt(_squares(centres[:, None], centres))
    balls, possible = np.zeros(1, np.int64), np.ones((1, len(centres)), bool)
    while len(balls):
        size = tree.end[balls] - tree.begin[balls]
        apart = np.where(possible, _squares((tree.sums[balls] / size[:, None])[:, None], centres), np.inf)
        best = apart.argmin(1)
        # Within a ball, the lead of one centre over another changes by at most 2 * radius * their distance.
        lead = apart - apart[np.arange(len(balls)), best][:, None]
        possible &= lead <= 2 * tree.radius[balls][:, None] * between[best] + 1e-9 * (1 + np.where(possible, apart, 0))
        whole = possible.sum(1) == 1
        np.add.at(sums, best[whole], tree.sums[balls[whole]])
        np.add.at(counts, best[whole], size[whole])
        for ball, centre in zip(balls[whole], best[whole]):
            owner[tree.begin[ball] : tree.end[ball]] = centre
        single = ~whole & (tree.halves[balls, 0] < 0)
        if single.any():
            at = np.concatenate([np.arange(tree.begin[b], tree.end[b]) for b in balls[single]])
            x = tree.points[at]
            theirs = np.where(np.repeat(possible[single], size[single], axis=0), _squares(x[:, None].astype(np.float64), centres), np.inf)
            owner[at] = nearest = theirs.argmin(1)
            np.add.at(sums, nearest, x)
            np.add.at(counts, nearest, 1)
        inner = ~whole & ~single
        balls, possible = tree.halves[balls[inner]].ravel(), np.repeat(possible[inner], 2, axis=0)
    return owner, sums, counts
