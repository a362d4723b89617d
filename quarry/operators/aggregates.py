"""Aggregation operators, including skew-aware counting.

Spark aggregates in two phases: each task combines its rows per key before
the shuffle, so a key holding a third of all rows still sends one partial row
per task. Plain counts therefore absorb skew by themselves; the rebalanced and
salted forms below exist for aggregates whose partial state is large, and give
identical results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from quarry.functions import space_split


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; null is a group."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def count_rebalanced(df: DataFrame, keys: str | Sequence[str], n: int | None = None,
                     name: str = "count") -> DataFrame:
    """Rows per group after spreading the input evenly over ``n`` partitions.

    ``n`` defaults to the session's shuffle partition count.
    Round-robin repartitioning evens out skewed input splits before the
    partial aggregation; the counts are the same as :func:`count_by`.
    """
    if n is None:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return count_by(df.repartition(n), keys, name)


def count_salted(df: DataFrame, key: str, hot_keys: Sequence[str], buckets: int = 20,
                 salt_from: Sequence[str] | None = None, name: str = "count") -> DataFrame:
    """Rows per key, with each hot key split into ``buckets`` salted parts.

    The salt is a hash of the row's columns (``salt_from``, default all), so
    a retried task assigns the same salt. Rows of other keys get salt 0.
    Counts per (key, salt) are summed back per key; the salt never appears in
    the output. Summing partials is valid for counts and sums, not for
    distinct counts.
    """
    cols = list(salt_from) if salt_from else df.columns
    salt = F.when(F.col(key).isin(list(hot_keys)),
                  F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in cols]), F.lit(buckets))
                  ).otherwise(F.lit(0))
    partial = (df.withColumn("_salt", salt).groupBy(key, "_salt")
               .agg(F.count(F.lit(1)).alias("_n")))
    return partial.groupBy(key).agg(F.sum("_n").alias(name))


def max_group_size(df: DataFrame, outer: str | Sequence[str], inner: str | Sequence[str],
                   name: str = "max_size") -> DataFrame:
    """Largest inner group per outer key: an aggregate of an aggregate."""
    sizes = count_by(df, [*_cols(outer), *_cols(inner)], "_size")
    return sizes.groupBy(*_cols(outer)).agg(F.max("_size").alias(name))


def collect_by(df: DataFrame, keys: str | Sequence[str], col: str, name: str, distinct: bool = True) -> DataFrame:
    """A group's values as a sorted array (nulls left out).

    Only for groups whose value set is bounded (years, regions): the array is
    built in one task per group.
    """
    agg = F.collect_set(col) if distinct else F.collect_list(col)
    return df.groupBy(*_cols(keys)).agg(F.array_sort(agg).alias(name))


def count_distinct_by(df: DataFrame, keys: str | Sequence[str], col: str, name: str) -> DataFrame:
    """Exact distinct non-null values of ``col`` per group."""
    return df.groupBy(*_cols(keys)).agg(F.countDistinct(col).alias(name))


def count_non_null_by(df: DataFrame, key: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Non-null count of every other column per key; null keys are dropped."""
    others = [c for c in (cols or df.columns) if c != key]
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in others]))


def global_summary(df: DataFrame, col: str | Column, count_name: str = "count",
                   mean_name: str = "mean") -> DataFrame:
    """One row: the number of rows and the mean of ``col`` (nulls ignored)."""
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.count(F.lit(1)).alias(count_name), F.avg(c).alias(mean_name))


def word_count(df: DataFrame, text: str = "text") -> DataFrame:
    """Frequency of every word, words split at single spaces.

    Only U+0020 separates: tabs and line breaks stay inside words, and two
    spaces make an empty word, which is counted like any other. Case and
    Unicode form are kept. Null text adds nothing. Words are counted per task
    before the shuffle, so frequent words cost one partial row per task.
    """
    words = df.where(F.col(text).isNotNull()).select(F.explode(space_split(text)).alias("word"))
    return count_by(words, "word")
