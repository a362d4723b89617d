"""Reshaping operators: exploding lists and unpivoting measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def explode_list(df: DataFrame, col: str, alias: str, keep_array: bool = False) -> DataFrame:
    """One row per element of array ``col``; null or empty arrays give none."""
    others = [c for c in df.columns if keep_array or c != col]
    return df.select(*[F.col(f"`{c}`") for c in others], F.explode(col).alias(alias))


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                     name_col: str = "characteristic", value_col: str = "val") -> DataFrame:
    """Turn measure columns into (name, value) rows, keeping null values."""
    return df.unpivot(list(ids), list(measures), name_col, value_col)
