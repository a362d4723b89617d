"""Set operations between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def missing_partitions(source: DataFrame, target: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` in ``source`` that ``target`` lacks.

    ``EXCEPT DISTINCT`` semantics: null equals null. Both sides are reduced
    to distinct values inside each task before they are compared, so only
    partition keys cross the network.
    """
    return source.select(col).distinct().subtract(target.select(col).distinct())
