"""Reproducible pseudo-random values derived from row content.

``rand()`` depends on how rows are split into partitions, so a retried or
re-planned task can draw different numbers. Hashing stable row attributes with
a seed gives the same draw for a row however the work is spread.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) from a 64-bit hash of ``seed`` and ``cols``.

    The top 53 bits of ``xxhash64`` become the mantissa, so every value is
    exactly representable and the spread is even.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def skewed_label(u: Column | str) -> Column:
    """City label for a uniform draw: the hot city for 90% of draws.

    Below 0.9 the label is ``BIG_CITY``; otherwise ``SMALL_CITY_`` followed by
    ``round((u - 0.9) * 1000)``, which spans 0 to 100.
    """
    u = F.col(u) if isinstance(u, str) else u
    small = F.concat(F.lit("SMALL_CITY_"), F.round((u - F.lit(0.9)) * 1000).cast("int").cast("string"))
    return F.when(u < 0.9, F.lit("BIG_CITY")).otherwise(small)
