"""Skewed city events: per-city counts three ways, key samples and joins.

One city holds about nine tenths of the rows, and its ``skew_key`` is a single
value. The jobs here show the ways to count and join such data so that no
task receives the hot key's rows alone, and check that every way gives the
same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.aggregates import count_by, count_rebalanced, count_salted
from quarry.operators.joins import frequent_keys, join_auto, join_behind_filter, join_skewed, join_sort_merge
from quarry.operators.sampling import row_draw
from quarry.session import run_folder
from quarry.sources.schemas import CITY_EVENTS
from quarry.sources.tables import read_table

CITY_COLUMNS = [f.name for f in CITY_EVENTS.fields]
COUNT_DAY = dt.date(2023, 11, 7)
HOT_CITY = "BIG_CITY"
SAMPLE_SEED = 2023
# Sample names and their fractions of the skewed table.
SAMPLE_FRACTIONS = {"s0001": 0.001, "s0003": 0.003, "s0015": 0.015}


def _day(events: DataFrame, day: dt.date) -> DataFrame:
    return events.where(F.col("date") == F.lit(day))


def _ordered(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.col("event_count").desc(), F.col("city").asc_nulls_first())


def city_event_counts(events: DataFrame, day: dt.date) -> DataFrame:
    """Rows per city on one day, most first (null city is one row)."""
    return _ordered(count_by(_day(events, day), "city", "event_count"))


def city_event_counts_rebalanced(events: DataFrame, day: dt.date, n: int | None = None) -> DataFrame:
    """Per-city counts after spreading the day's rows evenly."""
    return _ordered(count_rebalanced(_day(events, day), "city", n, "event_count"))


def city_event_counts_salted(events: DataFrame, day: dt.date, hot: str = HOT_CITY,
                             buckets: int = 20) -> DataFrame:
    """Per-city counts with the hot city split into salted parts."""
    return _ordered(count_salted(_day(events, day), "city", [hot], buckets, CITY_COLUMNS, "event_count"))


def city_daily_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct event ids per (date, city) over the whole table.

    The distinct count is planned on (date, city, event_id), which spreads
    the hot city over its event ids before the final count.
    """
    return (events.groupBy("date", "city")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("event_id").alias("distinct_events")))


def city_event_key_samples(stored: DataFrame, folder: str, seed: int = SAMPLE_SEED,
                           top: int = 100) -> DataFrame:
    """Draw the event-id samples, store each as its own table, return all.

    ``stored`` must be read straight from Parquet: each stored row's draw
    comes from its file and row index, so the same seed gives the same rows
    and copies of a row are drawn independently. The samples are nested
    (the smaller fractions keep a subset of the larger) because they share
    one draw. ``s100`` is the ``top`` rows of ``s0001`` with the smallest
    draws, exactly ``min(top, |s0001|)`` rows.
    """
    spark = stored.sparkSession
    drawn = stored.select("event_id", row_draw(stored, seed).alias("_draw"))
    smallest = min(SAMPLE_FRACTIONS.values())
    for name, fraction in SAMPLE_FRACTIONS.items():
        (drawn.where(F.col("_draw") < fraction).select("event_id")
         .write.mode("overwrite").parquet(f"{folder}/{name}"))
    first = drawn.where(F.col("_draw") < smallest).orderBy("_draw", "event_id").limit(top)
    first.select("event_id").write.mode("overwrite").parquet(f"{folder}/s100")
    parts = [spark.read.parquet(f"{folder}/{name}").select(F.lit(name).alias("sample"), "event_id")
             for name in [*SAMPLE_FRACTIONS, "s100"]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_events_to_sample(events: DataFrame, sample: DataFrame, strategy: str = "auto") -> DataFrame:
    """Join city events to a one-column sample of event ids.

    ``strategy`` is ``auto`` (planner's choice by size), ``sort_merge``,
    ``filtered`` (a Bloom filter of the sample goes out ahead of the shuffle) or
    ``broadcast``. A sample grows with its table, so ``broadcast`` leaves it to
    the planner too, which broadcasts a side of known small size. Null ids never
    match; repeated rows on either side multiply. All strategies give the
    same rows.
    """
    keys = sample.select("event_id").where(F.col("event_id").isNotNull())
    if strategy in ("auto", "broadcast"):
        joined = join_auto(events, keys, "event_id")
    elif strategy == "sort_merge":
        joined = join_sort_merge(events, keys, "event_id")
    elif strategy == "filtered":
        joined = join_behind_filter(events, keys, "event_id")
    else:
        raise ValueError(f"unknown join strategy {strategy!r}")
    return joined.select(*CITY_COLUMNS)


def skewed_key_join(events: DataFrame, day: dt.date, min_share: float = 0.05) -> DataFrame:
    """All events whose ``skew_key`` occurs on ``day``, once per event row.

    The keys of the day are distinct values, so a semi join returns each
    event at most once. Keys holding at least ``min_share`` of the rows
    (found on a sample) take a broadcast path; a plain shuffle join would
    send all rows of the hot key to one task.
    """
    keys = _day(events, day).select("skew_key").where(F.col("skew_key").isNotNull()).distinct()
    hot = frequent_keys(events, "skew_key", min_share)
    return join_skewed(events, keys, "skew_key", hot, "left_semi").select(*CITY_COLUMNS)


# --- jobs over stored tables ------------------------------------------------

def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "city_events")


def run_city_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city counts on the count day."""
    return city_event_counts(_events(spark, base_dir), COUNT_DAY)


def run_city_event_counts_rebalanced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city counts on the count day, rebalanced first."""
    return city_event_counts_rebalanced(_events(spark, base_dir), COUNT_DAY)


def run_city_event_counts_salted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city counts on the count day, hot city salted."""
    return city_event_counts_salted(_events(spark, base_dir), COUNT_DAY)


def run_city_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct ids per date and city."""
    return city_daily_counts(_events(spark, base_dir))


def run_city_event_key_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw and store the event-id samples in a fresh folder."""
    return city_event_key_samples(_events(spark, base_dir), run_folder(spark, "city_event_key_samples"))


def run_skewed_key_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """All events sharing a skew key with the count day."""
    return skewed_key_join(_events(spark, base_dir), COUNT_DAY)


# --- DuckDB statements of the same results, over a view ``city_events`` ------

CITY_EVENT_COUNTS_SQL = """
SELECT city, count(*) AS event_count FROM city_events WHERE date = DATE '2023-11-07' GROUP BY ALL
"""

CITY_DAILY_COUNTS_SQL = """
SELECT date, city, count(*) AS events, count(DISTINCT event_id) AS distinct_events
FROM city_events GROUP BY ALL
"""

SKEWED_KEY_JOIN_SQL = """
SELECT event_id, city, skew_key, date FROM city_events
WHERE skew_key IN (SELECT skew_key FROM city_events
                   WHERE date = DATE '2023-11-07' AND skew_key IS NOT NULL)
"""
