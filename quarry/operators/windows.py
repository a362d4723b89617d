"""Window operators: per-group top-n, gaps, running ids and islands.

Every window here is partitioned. A filter on ``row_number`` or ``rank``
directly over the window lets Spark insert a ``WindowGroupLimit`` before the
shuffle, so each task keeps at most ``n`` rows per group and a hot group never
moves all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _cols(cols: str | Sequence[str | Column]) -> list[str | Column]:
    return [cols] if isinstance(cols, str) else list(cols)


def top_n_per_group(df: DataFrame, by: str | Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n without gaps or ties.

    ``order`` should end in columns that make it total, or ties are broken
    arbitrarily.
    """
    w = Window.partitionBy(*_cols(by)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n_with_ties(df: DataFrame, by: str | Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows ranked strictly ahead) is at most ``n``.

    Ties share a rank, so a group can keep more than ``n`` rows.
    """
    w = Window.partitionBy(*_cols(by)).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def gap_to_previous(df: DataFrame, by: str | Sequence[str], order: str,
                    prev_col: str = "prev", gap_col: str = "gap") -> DataFrame:
    """Add the previous value of ``order`` within each group and the gap to it."""
    w = Window.partitionBy(*_cols(by)).orderBy(order)
    prev = F.lag(order).over(w)
    return df.withColumn(prev_col, prev).withColumn(gap_col, F.col(order) - F.col(prev_col))


def running_group_id(df: DataFrame, by: str | Sequence[str], order: str, is_break: Column,
                     id_col: str = "group_id") -> DataFrame:
    """Running count of break flags within each group, in ``order``.

    A row frame (not the default range frame) gives each row its own running
    value even when ``order`` has ties.
    """
    w = (Window.partitionBy(*_cols(by)).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(id_col, F.sum(is_break.cast("int")).over(w))


def consecutive_runs(df: DataFrame, by: str | Sequence[str], value: str) -> DataFrame:
    """Maximal runs of consecutive integers of ``value`` within each group.

    Gaps and islands: over distinct values, ``value - row_number`` is constant
    within a run. Returns ``by`` columns with ``start``, ``end`` and ``length``.
    """
    keys = _cols(by)
    distinct = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(value)
    island = F.col(value) - F.row_number().over(w)
    return (distinct.withColumn("_island", island)
            .groupBy(*keys, "_island")
            .agg(F.min(value).alias("start"), F.max(value).alias("end"))
            .withColumn("length", F.col("end") - F.col("start") + 1)
            .drop("_island"))


def neighbour_value(df: DataFrame, by: str | Sequence[str], order: str, value: str, part: str, name: str,
                    ahead: bool = False) -> DataFrame:
    """Add the ``value`` of the row before (or, with ``ahead``, after) each row of a group.

    ``part`` cuts a group into ranges of ``order``, so that no task sorts more than one
    range: rows at the edge of a range get theirs from the nearest range that has
    rows. ``order`` must be unique within a group and ``value`` not null.
    """
    keys = _cols(by)
    step, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    edges = df.groupBy(*keys, part).agg(edge(value, order).alias("_edge")).withColumn(
        "_edge", step("_edge").over(Window.partitionBy(*keys).orderBy(part)))
    inside = df.withColumn(name, step(value).over(Window.partitionBy(*keys, part).orderBy(order)))
    return inside.join(edges, [*keys, part]).withColumn(name, F.coalesce(name, "_edge")).drop("_edge")
