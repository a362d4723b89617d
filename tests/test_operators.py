"""Generic operators, checked against brute-force results on built rows."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

import pytest

from quarry.operators.sampling import sample_keys
from quarry.plans.profile import DOMAIN_TABLES, run_profile_tables
from quarry.operators.aggregates import (
    count_by,
    count_non_null_by,
    count_rebalanced,
    count_salted,
    word_count,
)
from quarry.operators.joins import (
    bloom_filter,
    join_behind_filter,
    join_salted,
    join_skewed,
    join_sort_merge,
)
from quarry.operators.sets import missing_partitions
from quarry.operators.windows import consecutive_runs, top_n_per_group, top_n_with_ties
from quarry.plans.reports import key_value_sums


def test_key_value_sums_golden(spark):
    pairs = spark.createDataFrame([(1, 2), (3, 4), (3, 6), (4, 5), (3, 4), (1, 5), (4, 1)], "k int, v int")
    got = {r.k: r.total for r in key_value_sums(pairs, "k", "v").collect()}
    assert got == {1: 7, 3: 14, 4: 6}


def test_word_count_golden_and_spacing(spark):
    docs = spark.createDataFrame([("a ab abc",), ("a ac abc",), ("b b ab abc",)], "text string")
    got = {r.word: r["count"] for r in word_count(docs).collect()}
    assert got == {"a": 2, "ab": 2, "abc": 3, "ac": 1, "b": 2}
    odd = spark.createDataFrame([("x  y",), ("x\ty ",), (None,), ("",)], "text string")
    got = {r.word: r["count"] for r in word_count(odd).collect()}
    assert got == {"x": 1, "": 3, "y": 1, "x\ty": 1}


def _skewed(spark):
    rows = [("HOT", i) for i in range(300)] + [(f"c{i % 7}", i) for i in range(70)] + [(None, 1), (None, 2)]
    return spark.createDataFrame(rows, "city string, id int")


def test_skew_counts_agree(spark):
    df = _skewed(spark)
    plain = sorted(map(tuple, count_by(df, "city").collect()), key=str)
    assert plain == sorted(map(tuple, count_rebalanced(df, "city", 5).collect()), key=str)
    assert plain == sorted(map(tuple, count_salted(df, "city", ["HOT"], 20).collect()), key=str)


def test_join_strategies_agree_with_brute_force(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)], "k string, x int")
    right = spark.createDataFrame([("a", 10), ("a", 11), ("b", 12), (None, 13)], "k string, y int")
    brute = sorted((lk, x, y) for lk, x in left.collect() for rk, y in right.collect()
                   if lk is not None and lk == rk)
    for joined in (left.join(right, "k"), join_sort_merge(left, right, "k"),
                   join_salted(left, right, "k", ["a"], 4), join_skewed(left, right, "k", ["a"])):
        assert sorted(map(tuple, joined.select("k", "x", "y").collect())) == brute


def test_top_n_per_group_and_ties(spark):
    df = spark.createDataFrame([("g", 5, "a"), ("g", 5, "b"), ("g", 4, "c"), ("h", 1, "d")],
                               "g string, v int, n string")
    top = top_n_per_group(df, "g", [F.col("v").desc(), F.col("n")], 1).collect()
    assert sorted((r.g, r.n) for r in top) == [("g", "a"), ("h", "d")]
    ties = top_n_with_ties(df, "g", [F.col("v").desc()], 1).collect()
    assert sorted((r.g, r.n) for r in ties) == [("g", "a"), ("g", "b"), ("h", "d")]


def test_consecutive_runs(spark):
    df = spark.createDataFrame([("a", 1990), ("a", 1991), ("a", 1991), ("a", 1993), ("a", None), ("b", 2000)],
                               "k string, y int")
    got = sorted(map(tuple, consecutive_runs(df, "k", "y").collect()))
    assert got == [("a", 1990, 1991, 2), ("a", 1993, 1993, 1), ("b", 2000, 2000, 1)]


def test_missing_partitions_null_equals_null(spark):
    src = spark.createDataFrame([(1,), (2,), (None,), (2,)], "d int")
    tgt = spark.createDataFrame([(2,), (None,), (5,)], "d int")
    assert [r.d for r in missing_partitions(src, tgt, "d").collect()] == [1]


def test_count_non_null_by_drops_null_keys(spark):
    df = spark.createDataFrame([(1, "x", None), (1, None, 3), (None, "y", 4)], "k int, a string, b int")
    got = [tuple(r) for r in count_non_null_by(df, "k").collect()]
    assert got == [(1, 1, 1)]
    assert collections.Counter(df.columns) == collections.Counter(["k", "a", "b"])


def test_salted_join_refuses_joins_that_keep_unmatched_right_rows(spark):
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    for how in ("right", "full"):
        with pytest.raises(ValueError):
            join_salted(rows, rows, "k", ["a"], 4, how)


def test_join_behind_filter_is_exact_and_its_filter_sparse(spark):
    left = spark.range(20_000).selectExpr("if(id % 50 = 0, null, concat('k', id % 9000)) AS k", "id AS v")
    right = spark.range(600).selectExpr("if(id % 40 = 0, null, concat('k', id % 500 * 30)) AS k", "id AS w")
    want = sorted(map(tuple, left.join(right, "k").collect()))
    assert want
    for size in (8, 1 << 20):  # one word for all keys, then room for each
        assert sorted(map(tuple, join_behind_filter(left, right, "k", size).collect())) == want
    assert join_behind_filter(left, right.limit(0), "k").count() == 0
    assert join_behind_filter(left.limit(0), right, "k").count() == 0
    words = 600 * 16 // 64
    rows = bloom_filter(right, "k", words).collect()
    assert len(rows) == 3 and all(len(r._bits) == 64 for r in rows)
    assert 500 < sum(bin(b & (2 ** 64 - 1)).count("1") for r in rows for b in r._bits) < 600 * 4
    with pytest.raises(ValueError):
        join_behind_filter(left, right.selectExpr("w AS k"), "k")


def test_sample_does_not_depend_on_where_rows_are_stored(spark, tmp_path):
    rows = spark.range(400).selectExpr("cast(id % 100 as string) AS k")  # four copies of each row
    rows.coalesce(1).write.parquet(f"{tmp_path}/a")
    rows.repartition(7).write.parquet(f"{tmp_path}/b")
    a, b = (sorted(r.k for r in sample_keys(spark.read.parquet(f"{tmp_path}/{n}"), "k", 0.3, 5).collect()) for n in "ab")
    assert a == b and 80 < len(a) < 160
    assert 0 < len({k for k in a if a.count(k) < 4})  # copies are drawn separately


def test_profiles_of_folders_with_one_name(spark, tmp_path):
    for parent, n in (("a", 3), ("b", 5)):
        for table in DOMAIN_TABLES:
            spark.range(n).write.parquet(f"{tmp_path}/{parent}/data/{table}.parquet")
    for parent, n in (("a", 3), ("b", 5)):
        assert {r.row_count for r in run_profile_tables(spark, f"{tmp_path}/{parent}/data").collect()} == {n}
