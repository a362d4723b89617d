"""Daily rollup of marketplace events, with incremental backfill and reloads.

The rollup holds, per event date, category and event type, the number of
events and of distinct customers. It is stored partitioned by ``event_date``
so that a day is the unit of loading, replacing and dropping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.sets import missing_partitions
from quarry.plans.events import PARSED_MARKET_EVENTS_SQL, load_events
from quarry.session import run_folder
from quarry.sinks.tables import (
    append_partitions,
    create_partitioned_table,
    replace_slices,
    write_partitioned,
)
from quarry.sources.schemas import EVENT_TYPES_DAILY

ROLLUP_KEYS = ["event_date", "category_id", "event_type"]
ROLLUP_COLUMNS = [f.name for f in EVENT_TYPES_DAILY.fields]


def event_types_daily(events: DataFrame) -> DataFrame:
    """Events and distinct customers per (event_date, category_id, event_type).

    Null category or event type is a group of its own; ``event_type`` is
    compared exactly. The distinct count is planned as a partial aggregate on
    (group, user_id), so a hot category spreads over users before it meets
    the final shuffle.
    """
    return (events.groupBy(*ROLLUP_KEYS)
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.countDistinct("user_id").alias("distinct_customer_count"))
            .select(*ROLLUP_COLUMNS))


def write_event_types_daily(events: DataFrame, path: str) -> DataFrame:
    """Write the rollup partitioned by ``event_date``, replacing ``path``."""
    write_partitioned(event_types_daily(events), path, "event_date")
    return events.sparkSession.read.parquet(path).select(*ROLLUP_COLUMNS)


def missing_rollup_days(events: DataFrame, target: DataFrame) -> DataFrame:
    """Event dates of ``events`` that have no row in the rollup ``target``."""
    return missing_partitions(events.select("event_date"), target.select("event_date"), "event_date")


def ensure_rollup_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create an empty rollup table if it does not exist."""
    create_partitioned_table(spark, table, EVENT_TYPES_DAILY, ["event_date"], location)


def backfill_event_types_daily(events: DataFrame, table: str) -> DataFrame:
    """Append to the rollup ``table`` the event days it lacks.

    Days already in the table are never touched, even if their counts are
    stale; repairing a day means dropping its partition first. A missing
    table counts as empty, so the first run loads every day. One job builds
    and appends all missing days together, and a second run appends nothing.
    Returns the table after the run.
    """
    spark = events.sparkSession
    ensure_rollup_table(spark, table)
    # at most one value per calendar day; as a filter it prunes partitions of the events
    missing = [row.event_date for row in missing_rollup_days(events, spark.table(table)).collect()]
    append_partitions(event_types_daily(events.where(F.col("event_date").isin(missing))), table)
    return spark.table(table).select(*ROLLUP_COLUMNS)


def reload_event_types_days(events: DataFrame, table: str, start: dt.date, end: dt.date) -> DataFrame:
    """Recompute the rollup for dates in ``[start, end)`` and replace those days.

    Days in the range get exactly the fresh rollup rows; a range day without
    events loses its partition; days outside the range are left as they are.
    The date predicate is applied before aggregating, so on a day-partitioned
    events table only the range's partitions are read. Rerunning gives the
    same table. Returns the table after the run.
    """
    spark = events.sparkSession
    ensure_rollup_table(spark, table)
    in_range = events.where((F.col("event_date") >= F.lit(start)) & (F.col("event_date") < F.lit(end)))
    fresh = event_types_daily(in_range)
    replace_slices(fresh, table, lambda day: start.isoformat() <= (day["event_date"] or "") < end.isoformat())
    return spark.table(table).select(*ROLLUP_COLUMNS)


def daily_distinct_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact events and approximate distinct users per event date.

    HyperLogLog++ sketches are merged across tasks, so the distinct estimate
    needs no shuffle of user ids; at ``rsd=0.01`` the estimate is within about
    3% of the exact count for nearly every day.
    """
    return (events.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


def run_event_types_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the daily rollup of ``market_events`` into a fresh table."""
    folder = run_folder(spark, "event_types_daily")
    return write_event_types_daily(load_events(spark, base_dir), f"{folder}/event_types_daily")


def run_daily_distinct_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily distinct users of ``market_events``."""
    return daily_distinct_users_approx(load_events(spark, base_dir))


# --- DuckDB statement of the rollup, over a view ``market_events`` ------------

EVENT_TYPES_DAILY_SQL = f"""
SELECT event_date, category_id, event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS distinct_customer_count
FROM ({PARSED_MARKET_EVENTS_SQL}) GROUP BY ALL
"""
