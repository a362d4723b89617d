"""Plan shape and equivalence checks on the stored sf0.01 tables."""

from __future__ import annotations

import math

from quarry.plans import charts, reports, skew
from quarry.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_and_filters_reach_the_scan(spark, sf01):
    df = skew.run_city_event_counts(spark, sf01)
    text = _plan(df)
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,2023-11-07)]" in text
    assert "ReadSchema: struct<city:string,date:date>" in text


def test_top_n_windows_limit_before_the_shuffle(spark, sf01):
    text = _plan(charts.chart_tracks(charts.load_prepared(spark, sf01)))
    assert "WindowGroupLimit" in text


def test_no_python_evaluation_in_reports(spark, sf01):
    for df in (reports.run_hour_of_day_profile(spark, sf01), charts.run_top_artists_per_feature(spark, sf01),
               charts.run_artist_longest_streak_array(spark, sf01)):
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_streak_methods_agree(spark, sf01):
    chart = charts.load_chart(spark, sf01)
    islands = sorted(map(tuple, charts.artist_longest_streak(chart).collect()))
    assert islands == sorted(map(tuple, charts.artist_longest_streak_array(chart).collect()))
    assert islands == sorted(map(tuple, charts.artist_longest_streak_lag(chart).collect()))


def test_brand_split_true_first(spark, sf01):
    rows = reports.run_brand_split(spark, sf01).collect()
    assert [r.is_brand for r in rows] == [True, False]


def test_samples_reproducible_and_near_their_fraction(spark, sf01, tmp_path):
    stored = read_table(spark, sf01, "city_events")
    n = stored.count()
    a = skew.city_event_key_samples(stored, str(tmp_path / "a"))
    b = skew.city_event_key_samples(read_table(spark, sf01, "city_events"), str(tmp_path / "b"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = {r["sample"]: r["count"] for r in a.groupBy("sample").count().collect()}
    for name, p in skew.SAMPLE_FRACTIONS.items():
        assert abs(sizes.get(name, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    assert sizes.get("s100", 0) == min(100, sizes.get("s0001", 0))


def test_join_strategies_agree_on_stored_rows(spark, sf01):
    events = read_table(spark, sf01, "city_events")
    sample = events.sample(fraction=0.01, seed=3).select("event_id")
    results = [sorted(map(tuple, skew.join_events_to_sample(events, sample, s).collect()))
               for s in ("auto", "sort_merge", "broadcast", "filtered")]
    assert results[0] == results[1] == results[2] == results[3]


def test_join_strategy_plans(spark, sf01):
    events = read_table(spark, sf01, "city_events")
    sample = events.sample(fraction=0.01, seed=3).select("event_id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        merge = _plan(skew.join_events_to_sample(events, sample, "sort_merge"))
        cast = _plan(skew.join_events_to_sample(events, sample, "broadcast"))
        filtered = _plan(skew.join_events_to_sample(events, sample, "filtered"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in merge and "BroadcastHashJoin" not in merge
    assert "BroadcastHashJoin" in cast
    # the plan reads from the result down to the scans
    top, shuffle, early = (filtered.index(x) for x in ("SortMergeJoin", "Exchange hashpartitioning(event_id", "LeftSemi"))
    assert top < shuffle < early


def test_hot_key_rows_take_the_broadcast_path(spark, sf01):
    text = _plan(skew.run_skewed_key_join(spark, sf01))
    assert "EqualTo(skew_key,big_event)" in text
    assert "BroadcastHashJoin" in text
