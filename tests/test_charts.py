"""Chart and feature reports on small track tables with results worked out by hand."""

from __future__ import annotations

from quarry.plans import charts, rollup
from quarry.sources.schemas import AUDIO_FEATURES


def test_ties_at_the_cut_all_chart(spark):
    rows = [("top", 2000, 90), *[("tied", 2000, 80)] * 150, ("low", 2000, 70),
            ("low", 2001, 5), ("low", 2001, 0), ("none", None, 3)]
    got = charts.artist_chart_entries_with_ties(
        spark.createDataFrame(rows, "name_artist string, release_year int, popularity int"), 100)
    assert {r.name_artist: r["count"] for r in got.collect()} == {"top": 1, "tied": 150, "low": 1, "none": 1}
    assert "rank(" not in got._jdf.queryExecution().toString()


def _rows(spark):
    """Two tracks of 2000 with features 0.2 and 0.6 (mean 0.4), one of an unknown year."""
    made = [(n, 1, *[v] * len(AUDIO_FEATURES), y, "['x']", n)
            for n, v, y in (("a", 0.2, 2000), ("b", 0.6, 2000), ("c", 0.0, 2001), ("d", 0.9, None))]
    features = ", ".join(f"{f} double" for f in AUDIO_FEATURES)
    return spark.createDataFrame(made, f"name string, popularity int, {features}, "
                                       "release_year int, artists string, name_artist string")


def test_features_are_divided_by_their_years_mean(spark):
    got = {r.name: (r.energy_mean, r.norm_energy_mean) for r in charts.normalized_features(_rows(spark)).collect()}
    assert {k: tuple(None if x is None else float(x) for x in v) for k, v in got.items()} == {
        "a": (0.4, 0.5), "b": (0.4, 1.5), "c": (0.0, None)}


def test_top_artists_per_feature(spark):
    got = sorted(map(tuple, charts.top_artists_per_feature(_rows(spark), 1).collect()))
    assert got == sorted((f"norm_{f}_mean", 1, "b", 1.5) for f in AUDIO_FEATURES)


def test_approximate_users_are_close(spark):
    events = spark.range(20_000).selectExpr("date'2023-10-01' AS event_date", "id % 5000 AS user_id")
    row = rollup.daily_distinct_users_approx(events).first()
    assert row.events == 20_000 and abs(row.approx_users - 5000) < 150
