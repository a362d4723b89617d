"""Streaming loads equal their batch versions, also across a restart."""

from __future__ import annotations

from quarry.plans import calls, rollup
from quarry.plans.events import parse_market_events
from quarry.sources.schemas import MARKET_EVENTS
from quarry.streaming import calls as calls_stream
from quarry.streaming import market as market_stream
from quarry.streaming.partials import rows_of_slices
from tests.test_loads import _events, _lines, _sorted


def _drop(df, folder, n):
    """Write ``df`` as ``n`` files into the arrival folder."""
    df.repartition(n).write.mode("append").parquet(folder)


def test_rollup_stream_equals_batch_across_restart(spark, tmp_path):
    src, out, state, cp = (str(tmp_path / p) for p in ("src", "out", "state", "cp"))
    raw = _events(spark)
    first, late = raw.limit(4), raw.exceptAll(raw.limit(4))
    _drop(first, src, 2)
    market_stream.event_types_daily_stream(spark, src, out, state, cp)
    _drop(late, src, 2)
    got = market_stream.event_types_daily_stream(spark, src, out, state, cp)
    assert _sorted(got) == _sorted(rollup.event_types_daily(parse_market_events(raw)))


def test_ingest_stream_equals_batch(spark, tmp_path):
    src = str(tmp_path / "src")
    raw = _events(spark)
    _drop(raw, src, 3)
    args = (src, str(tmp_path / "t"), str(tmp_path / "r"), str(tmp_path / "cp"))
    got = market_stream.ingest_stream(spark, *args)
    assert _sorted(got) == _sorted(parse_market_events(raw))
    again = market_stream.ingest_stream(spark, *args)
    assert again.count() == got.count()
    assert spark.read.schema(MARKET_EVENTS).parquet(str(tmp_path / "r")).count() == 2


def test_ingest_tasks_stay_small_however_much_has_arrived(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(market_stream, "TASK_BYTES", 1 << 20)
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    src = str(tmp_path / "src")
    for _ in range(24):
        _drop(_events(spark).where("event_time like '2023-%'").limit(1), src, 1)
    got = market_stream.ingest_stream(spark, src, str(tmp_path / "t"), str(tmp_path / "r"), str(tmp_path / "cp"))
    assert got.count() == len(list((tmp_path / "t").rglob("*.parquet"))) == 24
    assert spark.conf.get(name) == before


def test_rollup_tasks_stay_small_however_much_has_arrived(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(market_stream, "TASK_BYTES", 1 << 20)
    tasks, reduce = [], market_stream._reduce_events
    monkeypatch.setattr(market_stream, "_reduce_events", lambda batch: tasks.append(batch.rdd.getNumPartitions()) or reduce(batch))
    src, out, state, cp = (str(tmp_path / p) for p in ("src", "out", "state", "cp"))
    _drop(_events(spark).repartition(1), src, 1)
    for _ in range(23):
        _drop(_events(spark).limit(1), src, 1)
    market_stream.event_types_daily_stream(spark, src, out, state, cp)
    assert tasks == [24]


def test_call_count_stream_equals_batch(spark, tmp_path):
    src, out, state, cp = (str(tmp_path / p) for p in ("src", "out", "state", "cp"))
    lines = _lines(spark)
    _drop(lines, src, 3)
    got = calls_stream.region_user_counts_stream(spark, src, out, state, cp)
    assert _sorted(got) == _sorted(calls.region_user_counts(calls.delivery_lines(lines)))


def test_a_batch_may_touch_thousands_of_slices(spark):
    rows = spark.range(9000).selectExpr("id div 3 as day", "concat('r', id % 3) as region", "id")
    touched = rows.where("id % 3 = day % 3").select("day", "region")
    assert rows_of_slices(rows, touched).count() == 3000
    assert rows_of_slices(rows, touched.select("day").where("day < 2500")).count() == 7500


def test_call_counts_are_stored_in_one_folder_a_day(spark, tmp_path):
    src, out, state, cp = (str(tmp_path / p) for p in ("src", "out", "state", "cp"))
    lines = _lines(spark)
    _drop(lines, src, 1)
    got = calls_stream.region_user_counts_stream(spark, src, out, state, cp)
    assert len(list((tmp_path / "out").rglob("*.parquet"))) == got.select("date").distinct().count()
