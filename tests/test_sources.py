"""File-drop readers, CSV readers and generators on files built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.aggregates import collect_by, max_group_size
from quarry.operators.caching import shared_result
from quarry.plans.generate import generate_calls, generate_skewed_events
from quarry.sources.csv import read_quoted_csv
from quarry.sources.drops import list_drop_files, read_region_drops, regions_with_files


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def _landing(tmp_path):
    # Made-up call-log drops for the test, with the delivered header shape.
    root = tmp_path / "calls"
    _write(root / "MSK" / "2023-10-05.csv", "user_id,call_region, call_time\n1,MSK, 10\n1,SPB, 20\n,MSK, 3\n")
    _write(root / "SPB" / "2023-10-05.csv", "user_id,call_region, call_time\n")
    _write(root / "SPB" / "2023-10-06.csv", "user_id,call_region, call_time\n2,SPB,\n")
    _write(root / "KHB" / "2023-10-05.csv", "")
    _write(root / "KHB" / "2023-10-05.csv.tmp", "user_id,call_region, call_time\n9,KHB,1\n")
    _write(root / "SPB" / "2023-11-30.csv", "user_id,call_region, call_time\n5,SPB, 1\n")
    return str(root)


def test_read_region_drops_takes_region_and_date_from_path(spark, tmp_path):
    root = _landing(tmp_path)
    got = read_region_drops(spark, root, dt.date(2023, 10, 1), dt.date(2023, 11, 1))
    rows = sorted((r.region, r.date, r.user_id, r.call_region, r.call_time) for r in got.collect())
    assert rows == [("MSK", dt.date(2023, 10, 5), 1, "MSK", 10), ("MSK", dt.date(2023, 10, 5), 1, "SPB", 20),
                    ("SPB", dt.date(2023, 10, 6), 2, "SPB", None)]


def test_read_region_drops_missing_root_is_empty(spark, tmp_path):
    got = read_region_drops(spark, str(tmp_path / "nothing"), dt.date(2023, 10, 1), dt.date(2023, 11, 1))
    assert got.count() == 0


def test_listing_and_regions_with_files(spark, tmp_path):
    root = _landing(tmp_path)
    listing = {r.path.rsplit("/calls/", 1)[1]: r.size_bytes for r in list_drop_files(spark, root).collect()}
    assert listing["MSK/2023-10-05.csv"] > 0
    assert "KHB/2023-10-05.csv" not in listing
    regions = sorted(r.region for r in regions_with_files(spark, root, dt.date(2023, 10, 5)).collect())
    assert regions == ["MSK", "SPB"]


def test_read_quoted_csv(spark, tmp_path):
    # Made-up track rows for the test: quotes and commas inside fields.
    path = tmp_path / "tracks.csv"
    _write(path, 'name,artists\n"Hello, ""World""","[\'A\', \'B\']"\nPlain,[]\n')
    rows = [tuple(r) for r in read_quoted_csv(spark, str(path), schema="name string, artists string").collect()]
    assert rows == [('Hello, "World"', "['A', 'B']"), ("Plain", "[]")]


def test_generators_are_deterministic_and_shaped(spark):
    a = generate_skewed_events(spark, dt.date(2020, 11, 1), 3, 2000, seed=5)
    b = generate_skewed_events(spark, dt.date(2020, 11, 1), 3, 2000, seed=5).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where(F.col("city") == "BIG_CITY").count() / a.count()
    assert 0.87 < share < 0.93
    assert a.where((F.col("city") == "BIG_CITY") != (F.col("skew_key") == "big_event")).count() == 0
    assert sorted(r.date for r in a.select("date").distinct().collect()) == [
        dt.date(2020, 11, 1), dt.date(2020, 11, 2), dt.date(2020, 11, 3)]
    calls = generate_calls(spark, [dt.date(2023, 10, 1), dt.date(2023, 10, 2)], 5000, seed=3)
    shares = {r.call_region: r["count"] / 10000 for r in calls.groupBy("call_region").count().collect()}
    assert abs(shares["MSK"] - 0.5) < 0.03 and abs(shares["SOU"] - 0.03) < 0.01
    stats = calls.agg(F.min("user_id"), F.max("user_id"), F.min("call_time"), F.max("call_time")).first()
    assert stats[0] >= 1 and stats[1] <= 100 and stats[2] >= 0 and stats[3] <= 999


def test_max_group_size_and_collect_by(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 3), ("a", None)], "k string, y int")
    assert sorted(map(tuple, max_group_size(df, "k", "y").collect())) == [("a", 2), ("b", 1)]
    assert sorted(map(tuple, collect_by(df, "k", "y", "ys").collect())) == [("a", [1, 2]), ("b", [3])]
    with shared_result(df) as cached:
        assert cached.count() == 5
        assert cached.is_cached
    assert not df.is_cached
