"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions import (
    artist_list,
    category_level,
    delivery_date,
    delivery_region,
    event_time,
    hour_of_day,
    hour_start,
    longest_run,
    price_bin,
    release_year,
    utc_date,
    whole_number,
)


def _one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_event_time_accepts_only_the_exact_shape(spark):
    cases = {
        "2023-10-05 10:00:00": dt.datetime(2023, 10, 5, 10),
        "2023-10-05 10:00:00 UTC": dt.datetime(2023, 10, 5, 10),
        "  2023-10-05 23:59:59 UTC  ": dt.datetime(2023, 10, 5, 23, 59, 59),
        "2023-02-30 10:00:00": None,
        "2023-10-05 24:00:00": None,
        "2023-10-05T10:00:00Z": None,
        "2023-10-05": None,
        "n/a": None,
        "": None,
        "2023-10-05 10:00:00 utc": None,
        "2023-10-05 10:00:00 CET": None,
        None: None,
    }
    df = _one_col(spark, list(cases))
    got = {r.v: r.t for r in df.select("v", event_time("v").alias("t")).collect()}
    assert got == cases


def test_utc_buckets_ignore_session_zone(spark):
    df = _one_col(spark, ["2023-10-05 23:30:00 UTC"]).select(event_time("v").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = df.select(utc_date("t").alias("d"), hour_of_day("t").alias("h"),
                        F.unix_seconds(hour_start("t")).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.d == dt.date(2023, 10, 5)
    assert row.h == 23
    assert row.s == int(dt.datetime(2023, 10, 5, 23, tzinfo=dt.timezone.utc).timestamp())


def test_category_levels(spark):
    df = _one_col(spark, ["sport.bicycle", "tools.drills.pro.x", "tech", "", "Home.Kit-chen.a1", None])
    got = [tuple(r) for r in df.select(*[category_level("v", i) for i in (1, 2, 3)]).collect()]
    assert got == [("sport", "bicycle", ""), ("tools", "drills", "pro"), ("tech", "", ""),
                   ("", "", ""), ("Home", "Kit-chen", "a1"), (None, None, None)]


def test_artist_list_rule(spark):
    df = _one_col(spark, ["['Ana Lo', 'Mi Ra']", "[]", '["O\'Neil", \'Bo\']', "['Earth, Wind & Fire']", None])
    got = [r[0] for r in df.select(artist_list("v")).collect()]
    assert got == [["Ana Lo", "Mi Ra"], [""], ['"ONeil"', "Bo"], ["Earth", "Wind & Fire"], None]


def test_release_year(spark):
    df = _one_col(spark, ["1987-05-01", "1987-05", "1987", "0000", "n.d.", "", "87", None])
    got = [r[0] for r in df.select(release_year("v")).collect()]
    assert got == [1987, 1987, 1987, 0, None, None, None, None]


def test_price_bin_is_centred_and_half_up(spark):
    df = _one_col(spark, [4.99, 5.0, 14.99, 15.0, 25.0, 0.0, None], "double")
    got = [r[0] for r in df.select(price_bin("v")).collect()]
    assert got == [0.0, 10.0, 10.0, 20.0, 30.0, 0.0, None]


def test_whole_number(spark):
    df = _one_col(spark, [" 42", "007", "", "user_id", "1.5", "-3", "99999999999999999999", None])
    got = [r[0] for r in df.select(whole_number("v")).collect()]
    assert got == [42, 7, None, None, None, -3, None, None]


def test_delivery_path(spark):
    paths = ["/landing/calls/ex0/MSK/2023-10-05.csv", "/landing/calls/ex0/MSK/2023-10-05.csv.tmp",
             "/landing/calls/ex0/MSK/_SUCCESS", "/landing/calls/ex0/TST/2023-02-30.csv",
             "MSK/2023-10-06.csv", "/x/readme.txt"]
    df = _one_col(spark, paths)
    got = [tuple(r) for r in df.select(delivery_region("v"), delivery_date("v")).collect()]
    assert got == [("MSK", dt.date(2023, 10, 5)), (None, None), (None, None), (None, None),
                   ("MSK", dt.date(2023, 10, 6)), (None, None)]


def test_longest_run(spark):
    df = spark.createDataFrame(
        [([1990, 1991, 1991, 1993],), ([2000],), ([],), ([5, 3, 4, None, 9, 10],), (None,)],
        "v array<int>")
    got = [r[0] for r in df.select(longest_run("v")).collect()]
    assert got == [2, 1, 0, 3, None]


def test_exact_mean_rounds_midpoints_half_up(spark):
    from quarry.functions import exact_mean, exact_ratio
    df = spark.createDataFrame([(0.11,), (0.12,), (None,)], "v double")
    assert df.agg(exact_mean("v")).first()[0] == 0.12
    empty = spark.createDataFrame([(None,)], "v double")
    assert empty.agg(exact_mean("v")).first()[0] is None
    pairs = spark.createDataFrame([(0.345, 0.69), (0.5, 0.0), (None, 1.0)], "a double, b double")
    assert [r[0] for r in pairs.select(exact_ratio("a", "b")).collect()] == [0.5, None, None]
