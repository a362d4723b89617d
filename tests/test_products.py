"""Price history, pairs, neighbours, CSV loads and folder listings on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import nearest
from quarry.operators.joins import pairs_within_groups
from quarry.operators.windows import neighbour_value
from quarry.plans import market_csv, products, similar
from quarry.sources.listing import list_folder
from quarry.sources.schemas import AUDIO_FEATURES

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"


def test_price_history_carries_prices_over_days(spark):
    at = lambda day, hour: dt.datetime(2023, 10, day, hour)
    rows = [(1, at(1, 10), 5.0), (1, at(1, 11), 5.0), (1, at(1, 12), 4.0), (1, at(1, 13), 5.0), (1, at(3, 1), 5.0),
            (1, at(3, 2), 6.0), (1, at(3, 2), 7.0), (1, at(9, 2), 0.0), (2, at(5, 0), 1.0), (2, at(5, 0), 1.0), (3, at(5, 0), None)]
    events = spark.createDataFrame(rows, "product_id long, event_time timestamp, price double") \
        .withColumn("event_date", F.to_date("event_time"))
    got = sorted(map(tuple, products.product_price_history(events).collect()), key=lambda r: (r[0], r[2]))
    assert got == [(1, 5.0, at(1, 10), at(1, 12)), (1, 4.0, at(1, 12), at(1, 13)), (1, 5.0, at(1, 13), at(3, 2)),
                   (1, 6.0, at(3, 2), at(9, 2)), (1, 0.0, at(9, 2), None), (2, 1.0, at(5, 0), None)]


def test_neighbour_value_crosses_empty_ranges(spark):
    rows = [("a", t, t // 10) for t in (1, 2, 3, 45, 46, 90)] + [("b", 7, 0)]
    df = spark.createDataFrame(rows, "k string, t int, part int")
    before = {(r.k, r.t): r.n for r in neighbour_value(df, "k", "t", "t", "part", "n").collect()}
    after = {(r.k, r.t): r.n for r in neighbour_value(df, "k", "t", "t", "part", "n", ahead=True).collect()}
    assert before == {("a", 1): None, ("a", 2): 1, ("a", 3): 2, ("a", 45): 3, ("a", 46): 45, ("a", 90): 46, ("b", 7): None}
    assert after == {("a", 1): 2, ("a", 2): 3, ("a", 3): 45, ("a", 45): 46, ("a", 46): 90, ("a", 90): None, ("b", 7): None}


@pytest.mark.parametrize("part_rows", [1, 3, 1000])
def test_pairs_of_a_group_meet_once(spark, part_rows):
    rows = [("x", i) for i in range(9)] + [("y", 1), ("y", 5), ("z", 1)]
    got = pairs_within_groups(spark.createDataFrame(rows, "g string, i long"), "g", "i", part_rows).collect()
    assert sorted(map(tuple, got)) == [("x", a, b) for a in range(9) for b in range(a + 1, 9)] + [("y", 1, 5)]


@pytest.mark.parametrize("cell_points", [40, 2000])
def test_nearest_points_equal_brute_force(spark, cell_points):
    rng = np.random.default_rng(4)
    at = np.concatenate([rng.normal(size=(500, 3)), rng.normal(size=(300, 3)) / 50 + 3, np.round(rng.normal(size=(60, 3)), 1)])
    at = np.unique(at, axis=0)
    points = spark.createDataFrame([(f"p{i:04}", p) for i, p in enumerate(at.tolist())], "id string, point array<double>")
    got: dict[str, list] = {}
    for r in nearest.nearest_points(points, 4, cell_points).collect():
        got.setdefault(r.id, []).append(r.square)
    want = ((at[:, None] - at[None]) ** 2).sum(axis=2)
    np.fill_diagonal(want, np.inf)
    want.sort(axis=1)
    assert np.allclose([sorted(got[f"p{i:04}"]) for i in range(len(at))], want[:, :4], rtol=0, atol=1e-12)


def test_closer_points_are_found_within_the_radius_only():
    rng = np.random.default_rng(6)
    points = pd.DataFrame({"id": [f"p{i:03}" for i in range(700)], "point": list(rng.normal(size=(700, 6)) + 1e4)})
    queries = pd.DataFrame({"id": [f"q{i:03}" for i in range(300)], "point": list(rng.normal(size=(300, 6)) + 1e4)})
    square = sum((np.stack(queries.point)[:, i, None] - np.stack(points.point)[None, :, i]) ** 2 for i in range(6))
    # the radius of each third query is exactly its distance to a point, that of others has room for all or for none
    queries["radius"] = [np.sort(row)[2] if i % 3 == 0 else np.inf if i % 3 == 1 else row.min() / 2 for i, row in enumerate(square)]
    got = nearest.closer(queries, points, 5)
    want = [(f"q{i:03}", f"p{j:03}", row[j]) for i, row in enumerate(square) for j in np.argsort(row)[:(3, 5, 0)[i % 3]]]
    assert list(got.itertuples(index=False, name=None)) == want


def test_tasks_that_rank_viewed_products_grow_with_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(products, "TASK_PAIRS", 50)
    views = [("view", f"s{s}", p) for s in range(10) for p in range(s, s + 6)]
    got = products.also_viewed_products(spark.createDataFrame(views, "event_type string, user_session string, product_id long"))
    assert got.rdd.getNumPartitions() == 6
    assert [tuple(r)[1:] for r in sorted(got.where("product_id = 5").collect())] == [
        (1, 4, 5), (2, 6, 5), (3, 3, 4), (4, 7, 4), (5, 2, 3)]


def test_similar_tracks_with_equal_features_and_copies(spark):
    same = [(f"s{i}", 0.5) for i in range(9)]
    rows = [(i, *[v] * 6) for i, v in [*same, same[0], ("far", 0.9), ("near", 0.6), ("gone", None)]]
    tracks = spark.createDataFrame(rows, "id string, " + ", ".join(f"{c} double" for c in AUDIO_FEATURES))
    got: dict[str, list] = {}
    for r in sorted(similar.similar_tracks(tracks).collect(), key=lambda r: (r.id, r.rank)):
        got.setdefault(r.id, []).append(r.other_id)
    assert got["s0"] == ["s1", "s2", "s3", "s4", "s5"] and got["s8"] == ["s0", "s1", "s2", "s3", "s4"]
    assert got["far"] == ["near", "s0", "s1", "s2", "s3"] and got["near"] == ["s0", "s1", "s2", "s3", "s4"]
    assert len(got) == 11
    few = similar.similar_tracks(tracks.where("id in ('far', 'near', 'gone')")).collect()
    assert [(r.id, r.rank, r.other_id) for r in sorted(few)] == [("far", 1, "near"), ("near", 1, "far")]
    assert similar.similar_tracks(tracks.limit(0)).collect() == []


def test_csv_load_splits_lines_and_a_rerun_replaces_all(spark, tmp_path):
    good = [' 2023-11-20 10:00:00 UTC,view,1,1,"a\n""b"",c",x,1.5,7,s', "2023-11-20 23:59:59,view,1,1,,,,8,",
            "2023-11-21 00:00:00 UTC,,2,1,,,0,7,s"]
    bad = ["2023-11-20 10:00:00 UTC,view,x1,1,,,1.0,1,s", "2023-11-20 10:00:00 UTC,view,1,1,,,abc,1,s",
           "2023-11-20 10:00:00 UTC,view,1,1", "2023-11-20 10:00:00 UTC,view,1,1,,,1.0,1,s,more", 'n/a,"view",1,1,,,1,1,s']
    os.makedirs(tmp_path / "in")
    (tmp_path / "in" / "a.csv").write_text(HEADER + "\n".join([*good[:2], *bad]) + "\n")
    (tmp_path / "in" / "b.csv").write_text(HEADER + good[2] + "\n")
    folders = [str(tmp_path / name) for name in ("events", "rejects", "rollup")]
    for _ in range(2):
        rollup = market_csv.load_market_csv(spark, str(tmp_path / "in"), *folders)
        assert sorted(map(tuple, rollup.collect()), key=str) == [
            (dt.date(2023, 11, 20), 1, "view", 2, 2), (dt.date(2023, 11, 21), 1, None, 1, 1)]
        events = spark.read.parquet(folders[0])
        assert events.count() == 3 and events.where("category_code = 'a\\n\"b\",c'").count() == 1
        assert sorted(r.line for r in spark.read.parquet(folders[1]).collect()) == sorted(bad)


def test_listing_shows_every_file_and_follows_changes(spark, tmp_path):
    names = ["a/b/2023-10-01.csv", "a/_SUCCESS", "a/b/c/d/é %20 x.TMP", "top.txt"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * (0 if "SUCCESS" in name else 3))
        os.utime(tmp_path / name, (1700000000.7, 1700000000.7))
    listing = list_folder(spark, str(tmp_path))
    at = dt.datetime.fromtimestamp(1700000000)
    assert sorted(map(tuple, listing.collect())) == sorted(("/" + n, 0 if "SUCCESS" in n else 3, at) for n in names)
    (tmp_path / "top.txt").unlink()
    assert listing.count() == 3
    (tmp_path / "none").mkdir()
    assert list_folder(spark, str(tmp_path / "none")).collect() == []
