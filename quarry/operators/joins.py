"""Join strategies: automatic, sort-merge, behind a Bloom filter, skew split, salted.

A broadcast copies one side to every executor, so it is left to the planner,
which knows the size of a side, or used for a side bounded by its meaning.
``join_skewed`` handles a few hot keys on the large side by routing their rows
through a broadcast of just those keys' partners, while the remaining rows take
an ordinary shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


#: Largest Bloom filter that a join sends to every executor, in bytes.
FILTER_BYTES = 64 << 20
#: Filter bits for each key, and how many of them a key sets: about 2 % of other keys pass.
BITS_PER_KEY, BITS_SET = 16, 4
#: 64-bit words in a row of the filter.
BLOCK_WORDS = 64


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def join_auto(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Plain equi-join; the planner broadcasts a side whose estimated size is
    below ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution can
    switch to a broadcast once a shuffle stage reports a small side."""
    return left.join(right, _keys(on), how)


def join_sort_merge(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Shuffle both sides on the keys and merge; no session setting changes."""
    return left.join(right.hint("merge"), _keys(on), how)


def _filter_place(key: str, words: int) -> tuple[F.Column, F.Column]:
    """The word of a filter that a key belongs to, and the bits it sets there."""
    spread = F.xxhash64(F.lit(1), F.col(key))
    bits = F.lit(0).cast("long")
    for i in range(BITS_SET):
        place = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.xxhash64(F.col(key)), F.lit(words)), bits


def bloom_filter(keys: DataFrame, on: str, words: int) -> DataFrame:
    """A Bloom filter of the keys as rows: ``_block`` and its 64-bit words in ``_bits``.

    There are at most ``words / BLOCK_WORDS`` rows, rounded up, whatever the number of keys.
    """
    word, bits = _filter_place(on, words)
    filled = (keys.where(F.col(on).isNotNull()).select(word.alias("word"), bits.alias("bits"))
              .groupBy("word").agg(F.bit_or("bits").alias("bits")))
    found = F.map_from_entries(F.collect_list(F.struct(F.pmod("word", F.lit(BLOCK_WORDS)), "bits")))
    return (filled.groupBy(F.floor(F.col("word") / BLOCK_WORDS).alias("_block")).agg(found.alias("found"))
            .select("_block", F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BLOCK_WORDS - 1).cast("long")),
                                          lambda i: F.coalesce(F.col("found")[i], F.lit(0).cast("long"))).alias("_bits")))


def join_behind_filter(left: DataFrame, right: DataFrame, on: str, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Inner join of a large ``left`` to keys too many to broadcast, most of ``left`` dropped before the shuffle.

    A Bloom filter of the keys of ``right``, at most ``filter_bytes`` large, goes to
    every executor; rows of ``left`` that it excludes cannot match. The others meet
    ``right`` in a shuffle join, so the result is exact. With more keys than the filter
    has room for, more rows pass it. ``right`` is read three times: store it if it is
    costly, and it must give the same rows each time. Both key columns need one type.
    """
    if left.schema[on].dataType != right.schema[on].dataType:
        raise ValueError(f"the types of {on!r} differ between the two sides")
    words = max(1, min(-(-right.count() * BITS_PER_KEY // 64), filter_bytes // 8))
    word, bits = _filter_place(on, words)
    held = F.col("_bits")[F.pmod(word, F.lit(BLOCK_WORDS)).cast("int")]
    possible = left.join(F.broadcast(bloom_filter(right, on, words)),
                         (F.floor(word / BLOCK_WORDS) == F.col("_block")) & (held.bitwiseAND(bits) == bits), "left_semi")
    return join_sort_merge(possible, right, on)


def join_skewed(left: DataFrame, right: DataFrame, on: str, hot_keys: Sequence[object],
                how: str = "inner") -> DataFrame:
    """Join with the rows of a few hot keys of ``left`` kept out of the shuffle.

    Rows of ``left`` whose key is hot join a broadcast of the matching rows of
    ``right`` (their number is bounded by the hot-key list when ``right`` has
    one row per key); all other rows take a shuffle join. The union is the
    same as the plain join for ``inner`` and ``left_semi``.
    """
    if how not in ("inner", "left_semi"):
        raise ValueError("join_skewed supports inner and left_semi joins")
    hot = list(hot_keys)
    if not hot:
        return left.join(right, on, how)
    is_hot = F.col(on).isin(hot)
    hot_part = left.where(is_hot).join(F.broadcast(right.where(is_hot)), on, how)
    cold_part = left.where(~is_hot).join(right.where(~is_hot), on, how)
    return hot_part.unionByName(cold_part)


def frequent_keys(df: DataFrame, key: str, min_share: float = 0.05, fraction: float = 0.01,
                  seed: int = 7) -> list[object]:
    """Keys holding about ``min_share`` of the rows or more, found on a sample.

    The share is taken of the sampled rows that have a key, so at most
    ``1 / min_share`` keys are returned, however large the table is. The sample
    is aggregated on the key column alone. The list only decides which rows take
    the broadcast path; rows of any other key still join exactly.
    """
    counted = (df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
               .groupBy(key).agg(F.count(F.lit(1)).alias("n")))
    total = counted.agg(F.sum("n")).first()[0]
    return [r[0] for r in counted.where(F.col("n") >= min_share * total).collect()] if total else []


def join_group_stats(df: DataFrame, keys: str | Sequence[str], stats: DataFrame) -> DataFrame:
    """Join each row to the statistics of its own group (an equi-join)."""
    return df.join(stats, _keys(keys))


def join_salted(left: DataFrame, right: DataFrame, on: str, hot_keys: Sequence[object],
                buckets: int = 20, how: str = "inner") -> DataFrame:
    """Salted join: hot keys of ``left`` spread over ``buckets`` salts.

    Each left row of a hot key gets a salt from a hash of its columns; the
    matching right rows are replicated once per salt. Other keys use salt 0.
    The result equals the plain join. Right and full joins are refused: an
    unmatched right row would come back once per salt.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError("join_salted supports inner, left, left_semi and left_anti joins")
    hot = list(hot_keys)
    salted_left = left.withColumn(
        "_salt", F.when(F.col(on).isin(hot),
                        F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(buckets)))
        .otherwise(F.lit(0)))
    salts = F.when(F.col(on).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn("_salt", F.explode(salts))
    return salted_left.join(salted_right, [on, "_salt"], how).drop("_salt")


def pairs_within_groups(rows: DataFrame, group: str, item: str, part_rows: int = 1000,
                        tasks: int | None = None) -> DataFrame:
    """Every pair of different items of a group once: ``group``, ``a``, ``b`` with a < b.

    ``rows`` holds each item of a group once. A group of n items is cut into
    ``n / part_rows`` parts by a hash; an item meets its group once for each part, in
    its own task, so a very large group is spread over many tasks. With
    ``tasks``, the pairs are found in that many tasks, however small their input is.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    sized = rows.join(sizes, group).withColumn("_parts", F.ceil(F.col("_n") / part_rows).cast("int"))
    left = sized.select(group, F.col(item).alias("a"), F.pmod(F.xxhash64(item), "_parts").cast("int").alias("_part"))
    right = sized.select(group, F.col(item).alias("b"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    if tasks is not None:
        left, right = (side.repartition(tasks, group, "_part") for side in (left, right))
    return left.join(right, [group, "_part"]).where("a < b").select(group, "a", "b")
