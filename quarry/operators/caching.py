"""Sharing one computed intermediate between several queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def shared_result(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the block's queries and always release it afterwards.

    Memory-and-disk storage spills instead of failing when the intermediate
    outgrows executor memory.
    """
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()
