"""Reproducible sampling.

A row is kept when a seeded hash of its file and position falls below the
fraction. The draw does not depend on partitioning, task retries or plan
changes, and every row (copies included) is drawn independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.functions import uniform


def row_draw(df: DataFrame, seed: int) -> Column:
    """Uniform [0, 1) draw per row, from the row's values and its copy number.

    The same table gives the same draws wherever and in however many files it is
    stored. Equal rows are numbered, so each copy is drawn by itself.
    """
    values = [F.col(f"`{c}`") for c in df.columns]
    copy = F.row_number().over(Window.partitionBy(*values).orderBy(F.lit(0)))
    return uniform(seed, *[F.coalesce(v.cast("string"), F.lit("")) for v in values], copy)


def sample_rows(df: DataFrame, fraction: float, seed: int, draw_col: str = "_draw") -> DataFrame:
    """Bernoulli sample of stored rows at ``fraction`` with a fixed seed."""
    return df.withColumn(draw_col, row_draw(df, seed)).where(F.col(draw_col) < fraction)


def sample_keys(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample of one key column; each stored row is drawn independently."""
    return sample_rows(df, fraction, seed).select(key)
