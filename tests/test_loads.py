"""Incremental loads and sinks: backfill, reloads, insert-if-absent, file slices."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.plans import calls, rollup
from quarry.plans.events import ingest_market_events, parse_market_events
from quarry.sinks import tables
from quarry.sinks.tables import append_partitions, create_partitioned_table, insert_if_absent
from quarry.sources.schemas import MARKET_EVENTS, REGION_USER_COUNTS


def _events(spark):
    # Made-up marketplace rows for the test: several days, a repeat, a junk time.
    rows = [
        ("2023-10-01 10:00:00 UTC", "view", 1, 10, "a.b", "x", 1.0, 7, "s1"),
        ("2023-10-01 10:00:00 UTC", "view", 1, 10, "a.b", "x", 1.0, 7, "s1"),
        ("2023-10-01 11:00:00", "purchase", 2, 10, "a.b", None, 2.5, 8, "s2"),
        (" 2023-10-02 00:00:00 ", "view", 3, None, None, "null", 3.0, 7, "s3"),
        ("2023-10-03 23:59:59 UTC", None, 4, 11, "c", "y", 0.0, None, None),
        ("2023-10-05 05:00:00 UTC", "cart", 5, 12, "c.d.e", "y", 9.99, 9, "s4"),
        ("n/a", "view", 6, 12, "c", "y", 1.0, 9, "s5"),
        (None, "view", 6, 12, "c", "y", 1.0, 9, "s5"),
    ]
    return spark.createDataFrame(rows, MARKET_EVENTS)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def _table(stem):
    return f"quarry_tests.{stem}_{uuid.uuid4().hex[:8]}"


def test_ingest_splits_and_reruns_idempotently(spark, tmp_path):
    raw = _events(spark)
    table = ingest_market_events(raw, str(tmp_path / "t"), str(tmp_path / "r"))
    assert table.count() == 6
    again = ingest_market_events(raw, str(tmp_path / "t"), str(tmp_path / "r"))
    assert again.count() == 6
    rejects = spark.read.parquet(str(tmp_path / "r"))
    assert sorted(r.event_time for r in rejects.collect() if r.event_time) == ["n/a"]
    assert rejects.count() == 2
    assert sorted({r.event_date for r in again.collect()}) == [
        dt.date(2023, 10, 1), dt.date(2023, 10, 2), dt.date(2023, 10, 3), dt.date(2023, 10, 5)]


def test_backfill_equals_full_rebuild_and_second_run_adds_nothing(spark):
    events = parse_market_events(_events(spark))
    full = rollup.event_types_daily(events)
    table = _table("backfill")
    rollup.ensure_rollup_table(spark, table)
    append_partitions(full.where(F.col("event_date") == F.lit(dt.date(2023, 10, 1))), table)
    first = _sorted(rollup.backfill_event_types_daily(events, table))
    assert first == _sorted(full)
    assert _sorted(rollup.backfill_event_types_daily(events, table)) == first


def test_backfill_missing_target_loads_everything(spark):
    events = parse_market_events(_events(spark))
    table = _table("backfill_new")
    assert _sorted(rollup.backfill_event_types_daily(events, table)) == _sorted(rollup.event_types_daily(events))


def test_reload_replaces_range_only(spark):
    events = parse_market_events(_events(spark))
    full = rollup.event_types_daily(events)
    stale = full.withColumn("event_count", F.col("event_count") + 7)
    extra = spark.createDataFrame([(dt.date(2023, 10, 4), 1, "view", 1, 1),
                                   (dt.date(2023, 12, 15), 1, "view", 1, 1)], full.schema)
    table = _table("reload")
    rollup.ensure_rollup_table(spark, table)
    append_partitions(stale.unionByName(extra), table)
    start, end = dt.date(2023, 10, 2), dt.date(2023, 10, 5)
    after = rollup.reload_event_types_days(events, table, start, end)
    got = _sorted(after)
    in_range = (F.col("event_date") >= F.lit(start)) & (F.col("event_date") < F.lit(end))
    want = _sorted(full.where(in_range).unionByName(stale.where(~in_range))
                   .unionByName(extra.where(F.col("event_date") == F.lit(dt.date(2023, 12, 15)))))
    assert got == want
    assert _sorted(rollup.reload_event_types_days(events, table, start, end)) == want


def _lines(spark):
    # Made-up call-log lines for the test: a header repeat, blank ids, a wrong region.
    rows = [
        ("/l/MSK/2023-10-05.csv", 1, "1", "MSK", " 10"),
        ("/l/MSK/2023-10-05.csv", 2, "1", "SPB", " 20"),
        ("/l/MSK/2023-10-05.csv", 3, "user_id", "call_region", " call_time"),
        ("/l/MSK/2023-10-05.csv", 4, "", "MSK", " 5"),
        ("/l/SPB/2023-10-06.csv", 1, " 2 ", "SPB", ""),
        ("/l/SPB/2023-10-06.csv.tmp", 1, "3", "SPB", "1"),
        ("/l/KHB/2023-10-07.csv", 1, "4", "KHB", "7"),
    ]
    return spark.createDataFrame(rows, "path string, line_no int, user_id string, call_region string, "
                                       "call_time string")


def test_delivery_lines_and_counts(spark):
    parsed = calls.delivery_lines(_lines(spark))
    assert sorted((r.region, r.user_id, r.call_time) for r in parsed.collect()) == [
        ("KHB", 4, 7), ("MSK", 1, 10), ("MSK", 1, 20), ("SPB", 2, None)]
    counts = _sorted(calls.region_user_counts(parsed))
    assert counts == sorted([(dt.date(2023, 10, 5), "MSK", 1, 2), (dt.date(2023, 10, 6), "SPB", 2, 1),
                             (dt.date(2023, 10, 7), "KHB", 4, 1)], key=str)
    assert calls.call_line_rejects(_lines(spark)).count() == 2


def test_reload_region_days_is_idempotent_and_clears_empty_slices(spark):
    lines = _lines(spark)
    table = _table("serving")
    calls.ensure_serving_table(spark, table)
    target = spark.createDataFrame([
        (dt.date(2023, 10, 5), "MSK", 1, 99),
        (dt.date(2023, 10, 6), "ZZZ", 1, 3),
        (dt.date(2023, 10, 7), "KHB", 4, 50),
    ], REGION_USER_COUNTS)
    append_partitions(target, table)
    start, end = dt.date(2023, 10, 5), dt.date(2023, 10, 7)
    want = sorted([(dt.date(2023, 10, 5), "MSK", 1, 2), (dt.date(2023, 10, 6), "SPB", 2, 1),
                   (dt.date(2023, 10, 7), "KHB", 4, 50)], key=str)
    assert _sorted(calls.reload_region_days(lines, table, start, end)) == want
    assert _sorted(calls.reload_region_days(lines, table, start, end)) == want


def test_reload_that_fails_leaves_the_old_slices(spark, monkeypatch):
    lines, table = _lines(spark), _table("failing")
    calls.ensure_serving_table(spark, table)
    old = [(dt.date(2023, 10, 5), "MSK", 1, 99), (dt.date(2023, 10, 6), "a=b/c %'d", 1, 3),
           (dt.date(2023, 10, 9), "x y%'z", 2, 4), (dt.date(2023, 10, 9), None, 3, 5)]
    append_partitions(spark.createDataFrame(old, REGION_USER_COUNTS), table)
    days = dt.date(2023, 10, 5), dt.date(2023, 10, 8)

    def fail(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patched:
        patched.setattr(tables, "_publish", fail)
        with pytest.raises(RuntimeError):
            calls.reload_region_days(lines, table, *days)
    assert _sorted(spark.table(table).select(*calls.COUNT_COLUMNS)) == sorted(old, key=str)
    want = sorted([(dt.date(2023, 10, 5), "MSK", 1, 2), (dt.date(2023, 10, 6), "SPB", 2, 1),
                   (dt.date(2023, 10, 7), "KHB", 4, 1), *old[2:]], key=str)
    assert _sorted(calls.reload_region_days(lines, table, *days)) == want


def test_append_writes_one_small_file_per_day(spark):
    table = _table("files")
    rollup.ensure_rollup_table(spark, table)
    rows = spark.range(4000).repartition(8).select(
        F.date_add(F.lit(dt.date(2023, 1, 1)), (F.col("id") % 20).cast("int")).alias("event_date"),
        F.col("id").alias("category_id"), F.lit("view").alias("event_type"),
        F.lit(1).cast("long").alias("event_count"), F.lit(1).cast("long").alias("distinct_customer_count"))
    append_partitions(rows, table)
    assert len(spark.table(table).inputFiles()) == 20


def test_append_region_day_counts_appends_again(spark):
    table = _table("appended")
    for runs in (1, 2):
        added = calls.append_region_day_counts(_lines(spark), table, "MSK", dt.date(2023, 10, 5))
        assert _sorted(added) == [(dt.date(2023, 10, 5), "MSK", 1, 2)]
        assert spark.table(table).count() == runs


def test_insert_if_absent_never_updates(spark):
    table = _table("absent")
    create_partitioned_table(spark, table, REGION_USER_COUNTS, ["date", "region"])
    append_partitions(spark.createDataFrame([(dt.date(2023, 10, 5), "MSK", 1, 99)], REGION_USER_COUNTS), table)
    fresh = calls.region_user_counts(calls.delivery_lines(_lines(spark)))
    added = insert_if_absent(fresh, table, ["date", "region", "user_id"])
    assert added.count() == 2
    assert insert_if_absent(fresh, table, ["date", "region", "user_id"]).count() == 0
    got = {(r.region, r.user_id): r["count"] for r in spark.table(table).collect()}
    assert got == {("MSK", 1): 99, ("SPB", 2): 1, ("KHB", 4): 1}


def test_region_count_files_rerun_replaces_only_written_slices(spark, tmp_path):
    root = str(tmp_path / "counts")
    counts = calls.region_user_counts(calls.delivery_lines(_lines(spark)))
    first = _sorted(calls.write_region_count_files(counts, root))
    assert first == _sorted(counts)
    changed = counts.where(F.col("region") == "MSK").withColumn("count", F.lit(5).cast("bigint"))
    after = {(r.region, r.user_id): r["count"] for r in calls.write_region_count_files(changed, root).collect()}
    assert after == {("MSK", 1): 5, ("SPB", 2): 1, ("KHB", 4): 1}
    header = open(next((tmp_path / "counts").glob("region=MSK/date=*/*.csv"))).readline().strip()
    assert header == "user_id,count"


def test_a_large_partition_is_written_by_several_small_tasks(spark, tmp_path):
    rows = spark.range(0, 2_000_000, 1, 8).select(F.lit(1).alias("day"), F.rand(1).alias("x"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    tables.write_partitioned(rows, str(tmp_path / "t"), "day")
    assert len(list((tmp_path / "t" / "day=1").glob("*.parquet"))) > 1
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == before
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2_000_000
