"""Exact nearest neighbours among points, without comparing all pairs.

A k-d tree, fitted on a sample, cuts space into cells of about equal numbers of points.
Each cell finds its points' neighbours among its own. That bounds how far away a better
neighbour can be, so a point then visits only the cells that reach into this distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from quarry.operators.windows import top_n_per_group
from quarry.session import shared_root

#: Points of a cell, about, and how many of them the sample holds.
CELL_POINTS = 2000
CELL_SAMPLE = 20
#: Rows of a distance matrix that are computed at a time.
ROWS = 256
#: More than the relative error of a squared distance that a matrix product gives.
ROUNDING = 1e-13


class Cells:
    """A k-d tree over ``sample``, whose leaves hold about ``size`` of its points."""

    def __init__(self, sample: np.ndarray, size: int):
        width = sample.shape[1]
        self.axis, self.cut, self.child = [-1], [0.0], [0]
        self.low, self.high = [np.full(width, -np.inf)], [np.full(width, np.inf)]
        todo = [(0, sample)]
        while todo:
            node, points = todo.pop()
            spread = np.ptp(points, axis=0) if len(points) > size else np.zeros(width)
            if not spread.any():
                continue
            axis = int(spread.argmax())
            cut = np.median(points[:, axis])
            if cut == points[:, axis].min():
                cut = points[points[:, axis] > cut, axis].min()
            self.axis[node], self.cut[node], self.child[node] = axis, cut, len(self.axis)
            for upper in (False, True):
                low, high = self.low[node].copy(), self.high[node].copy()
                (low if upper else high)[axis] = cut
                todo.append((len(self.axis), points[(points[:, axis] >= cut) == upper]))
                for values, value in ((self.axis, -1), (self.cut, 0.0), (self.child, 0), (self.low, low), (self.high, high)):
                    values.append(value)
        self.axis, self.cut, self.child, self.low, self.high = map(np.array, (self.axis, self.cut, self.child, self.low, self.high))

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), dtype=np.int64)
        while len(inner := np.flatnonzero(self.axis[node] >= 0)):
            at = node[inner]
            node[inner] = self.child[at] + (points[inner, self.axis[at]] >= self.cut[at])
        return node

    def within(self, points: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and a cell that lies closer to it than its squared distance."""
        which, node = np.arange(len(points)), np.zeros(len(points), dtype=np.int64)
        found = []
        while len(which):
            gap = np.maximum(0, np.maximum(self.low[node] - points[which], points[which] - self.high[node]))
            near = (gap ** 2).sum(axis=1) < squares[which]
            which, node = which[near], node[near]
            leaf = self.axis[node] < 0
            found.append((which[leaf], node[leaf]))
            which, node = np.repeat(which[~leaf], 2), (self.child[node[~leaf]][:, None] + [0, 1]).ravel()
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (which, node)


def closest(points: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` others nearest to each of ``points``, and their squared distances."""
    at, ids = np.stack(points["point"].to_numpy()), points["id"].to_numpy()
    others, squares = [], []
    for start in range(0, len(ids), ROWS):
        from_ = at[start:start + ROWS]
        square = sum((from_[:, i, None] - at[None, :, i]) ** 2 for i in range(at.shape[1]))
        square[np.arange(len(from_)), np.arange(start, start + len(from_))] = np.inf
        best = np.argpartition(square, k - 1, axis=1)[:, :k] if k < len(ids) else np.tile(np.arange(len(ids)), (len(from_), 1))
        for row, found in zip(square, best):
            found = found[np.isfinite(row[found])]
            others.append(ids[found].tolist())
            squares.append(row[found].tolist())
    return pd.DataFrame({"id": ids, "others": others, "squares": squares})


def closer(queries: pd.DataFrame, points: pd.DataFrame, k: int) -> pd.DataFrame:
    """Those of ``points`` within each query's ``radius`` (squared), the ``k`` nearest at most.

    ``queries`` are none of ``points``. One matrix product tells, up to rounding, which
    points can be near enough; only their distances are then worked out exactly.
    """
    points = points.sort_values("id")
    at, ids = np.stack(points["point"].to_numpy()), points["id"].to_numpy()
    from_, radius = np.stack(queries["point"].to_numpy()), queries["radius"].to_numpy()
    middle = at.mean(axis=0)
    a, b = from_ - middle, at - middle
    norm_a, norm_b = (a ** 2).sum(axis=1), (b ** 2).sum(axis=1)
    # (a - b)^2 = a^2 + b^2 - 2ab, less what may count as near
    limit = radius + ROUNDING * (norm_a + norm_b.max())
    left = np.column_stack([-2 * a, np.ones(len(a)), norm_a - np.where(np.isfinite(limit), limit, 0)])
    right = np.column_stack([b, norm_b, np.ones(len(b))]).T
    found = []
    for start in range(0, len(a), ROWS):
        far = left[start:start + ROWS] @ right > 0
        far[~np.isfinite(limit[start:start + ROWS])] = False
        query, point = np.nonzero(~far)
        query += start
        square = sum((from_[query, i] - at[point, i]) ** 2 for i in range(at.shape[1]))
        near = (square <= radius[query]) & np.isfinite(square)
        query, point, square = query[near], point[near], square[near]
        order = np.lexsort((point, square, query))
        query, point, square = query[order], point[order], square[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((query[first], point[first], square[first]))
    query, point, square = (np.concatenate(part) for part in zip(*found))
    return pd.DataFrame({"id": queries["id"].to_numpy()[query], "other": ids[point], "square": square})


def nearest_points(points: DataFrame, k: int, cell_points: int = CELL_POINTS) -> DataFrame:
    """``id``, ``other`` and ``square`` (squared distance) of each point's ``k`` nearest others.

    ``points`` holds a unique string ``id`` and an array of finite doubles ``point``, no two
    alike (many equal points could not be told apart by any cell). The tree is fitted on one
    point in ``cell_points / 20``, chosen by hash; that affects speed alone.
    """
    spark = points.sparkSession
    one_in = max(1, cell_points // CELL_SAMPLE)
    sample = [r.point for r in points.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).select("point").collect()]
    if not sample:
        sample = [r.point for r in points.select("point").limit(1).collect()] or [[0.0]]
    cells = Cells(np.array(sample, dtype=float), CELL_SAMPLE)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=cells.of(np.stack(batch["point"].to_numpy())))

    def inside(cell: pd.DataFrame) -> pd.DataFrame:
        found = closest(cell, k)
        radius = [max(s) if len(s) >= k else np.inf for s in found["squares"]]
        return found.assign(point=cell["point"].to_numpy(), cell=cell["cell"].to_numpy(), radius=radius)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                which, cell = cells.within(np.stack(batch["point"].to_numpy()), batch["radius"].to_numpy())
                away = cell != batch["cell"].to_numpy()[which]
                yield batch[["id", "point", "radius"]].iloc[which[away]].assign(cell=cell[away])

    shared_root(spark)
    placed = points.select("id", "point").mapInPandas(place, "id string, point array<double>, cell long")
    own = placed.groupBy("cell").applyInPandas(
        inside, "id string, others array<string>, squares array<double>, point array<double>, cell long, radius double").checkpoint()
    visits = own.select("id", "point", "cell", "radius").mapInPandas(visit, "id string, point array<double>, radius double, cell long")
    away = visits.groupBy("cell").cogroup(own.select("id", "point", "cell").groupBy("cell")).applyInPandas(
        lambda queries, held: closer(queries, held, k) if len(queries) and len(held) else
        pd.DataFrame(columns=["id", "other", "square"], dtype=object), "id string, other string, square double")
    each = own.select("id", F.explode(F.arrays_zip("others", "squares")).alias("o")).select(
        "id", F.col("o.others").alias("other"), F.col("o.squares").alias("square")).unionByName(away)
    return top_n_per_group(each, "id", [F.asc("square"), F.asc("other")], k).select("id", "other", "square")
