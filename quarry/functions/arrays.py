"""Array expressions evaluated inside the JVM (no Python worker)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def longest_run(values: Column | str) -> Column:
    """Length of the longest run of consecutive integers in an int array.

    Repeats count once and nulls are ignored; an empty or all-null array gives
    0, a null array null. The array is sorted and de-duplicated, then folded
    once with ``aggregate``, carrying (previous value, current run, best run).
    """
    arr = F.col(values) if isinstance(values, str) else values
    clean = F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))
    start = F.struct(
        F.lit(None).cast("bigint").alias("prev"),
        F.lit(0).cast("bigint").alias("run"),
        F.lit(0).cast("bigint").alias("best"),
    )

    def step(acc: Column, x: Column) -> Column:
        run = F.when(acc["prev"].isNotNull() & (x.cast("bigint") == acc["prev"] + 1),
                     acc["run"] + 1).otherwise(F.lit(1).cast("bigint"))
        return F.struct(
            x.cast("bigint").alias("prev"),
            run.alias("run"),
            F.greatest(acc["best"], run).alias("best"),
        )

    return F.aggregate(clean, start, step, lambda acc: acc["best"])
