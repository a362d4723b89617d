"""Generators for skewed event tables and call logs, for load testing.

Every random value is a hash of the row id and a seed, so a table is the same
however many tasks build it and whichever task is retried.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions import skewed_label, uniform

# Call regions and their weights in percent, in the order they are drawn.
CALL_REGIONS = [("MSK", 50), ("SPB", 30), ("KHB", 10), ("POV", 4), ("SIB", 3), ("SOU", 3)]


def generate_skewed_events(spark: SparkSession, start: dt.date, days: int, rows_per_day: int,
                           seed: int = 1) -> DataFrame:
    """Events with 90% on ``BIG_CITY`` and the rest over 101 small cities.

    ``event_id`` is the SHA-256 hex of the row's uniform draw; ``skew_key``
    is ``big_event`` for the hot city and the event id otherwise; ``date``
    spreads rows evenly over ``days`` days from ``start``.
    """
    ids = spark.range(0, days * rows_per_day)
    u = uniform(seed, "id")
    event_id = F.sha2(uniform(seed + 1, "id").cast("string"), 256)
    return ids.select(
        event_id.alias("event_id"),
        skewed_label(u).alias("city"),
        F.when(u < 0.9, F.lit("big_event")).otherwise(event_id).alias("skew_key"),
        F.date_add(F.lit(start), (F.col("id") / rows_per_day).cast("int")).alias("date"),
    )


def generate_calls(spark: SparkSession, dates: list[dt.date], rows_per_day: int, seed: int = 1,
                   users: int = 100) -> DataFrame:
    """Call-log rows: user 1..``users``, weighted region, duration 0..999."""
    ids = spark.range(0, len(dates) * rows_per_day)
    u = uniform(seed, "id") * 100
    # Cumulative weight bounds: a draw below a region's bound picks it.
    bound, region = 0, None
    for name, weight in CALL_REGIONS[:-1]:
        bound += weight
        region = (F.when(u < bound, F.lit(name)) if region is None
                  else region.when(u < bound, F.lit(name)))
    region = region.otherwise(F.lit(CALL_REGIONS[-1][0]))
    day_index = (F.col("id") / rows_per_day).cast("int")
    day = F.element_at(F.array(*[F.lit(d) for d in dates]), day_index + 1)
    return ids.select(
        (F.floor(uniform(seed + 1, "id") * users) + 1).cast("int").alias("user_id"),
        region.alias("call_region"),
        F.floor(uniform(seed + 2, "id") * 1000).cast("int").alias("call_time"),
        day.alias("date"),
    )
