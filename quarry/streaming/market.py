"""Streaming loads of marketplace events: ingest and the daily rollup.

Both read a folder where raw event files keep arriving (Parquet with the raw
schema) and keep their progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.events import TABLE_COLUMNS, market_event_rejects, parse_market_events
from quarry.plans.rollup import ROLLUP_COLUMNS
from quarry.sources.schemas import EVENT_TYPES_DAILY, MARKET_EVENTS
from quarry.streaming.partials import file_stream, partials_batch_writer

#: Bytes of arrived files that one task reads.
TASK_BYTES = 32 << 20


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """While this lasts, a task reads about ``TASK_BYTES``, or one file that cannot be split.

    Batches of a stream follow the session's setting of the moment; it gets its own back.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, f"{TASK_BYTES}b")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw events as a stream of arriving Parquet files, oldest first.

    A batch takes all waiting files unless ``max_files_per_trigger`` is given.
    """
    return file_stream(spark, MARKET_EVENTS, source_dir, max_files_per_trigger)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_ingest_stream(spark: SparkSession, source_dir: str, table_path: str, rejects_path: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the streaming ingest: events to a day-partitioned table, rejects aside.

    Both outputs are file sinks, whose commit log makes each micro-batch
    appear exactly once even when a batch is retried after a failure. Late
    rows land in their own day's partition.
    """
    raw = read_event_stream(spark, source_dir, max_files_per_trigger)
    good = (_trigger(parse_market_events(raw).writeStream.format("parquet")
                     .partitionBy("event_date").option("path", table_path)
                     .option("checkpointLocation", f"{checkpoint_dir}/table"), available_now).start())
    bad = (_trigger(market_event_rejects(raw).writeStream.format("parquet")
                    .option("path", rejects_path)
                    .option("checkpointLocation", f"{checkpoint_dir}/rejects"), available_now).start())
    return [good, bad]


def ingest_stream(spark: SparkSession, source_dir: str, table_path: str, rejects_path: str,
                  checkpoint_dir: str) -> DataFrame:
    """Run the streaming ingest over everything that has arrived; return the table.

    A task sorts its events by day before it writes them, so tasks are kept small
    however much has arrived.
    """
    with small_tasks(spark):
        for q in start_ingest_stream(spark, source_dir, table_path, rejects_path, checkpoint_dir):
            q.awaitTermination()
    return spark.read.parquet(table_path).select(*TABLE_COLUMNS)


def _reduce_events(batch: DataFrame) -> DataFrame:
    events = parse_market_events(batch)
    return (events.groupBy("event_date", "category_id", "event_type", "user_id")
            .agg(F.count(F.lit(1)).alias("n")))


def _merge_events(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("event_date", "category_id", "event_type")
            .agg(F.sum("n").alias("event_count"), F.countDistinct("user_id").alias("distinct_customer_count"))
            .select(*ROLLUP_COLUMNS))


def start_event_types_daily_stream(spark: SparkSession, source_dir: str, rollup_path: str,
                                   state_dir: str, checkpoint_dir: str, available_now: bool = True,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the streaming daily rollup.

    Partials hold event counts per (day, category, type, user); the rollup of
    a day is the sum of its partial counts and the number of distinct users
    among them, which is exact however the rows were split into batches.
    """
    raw = read_event_stream(spark, source_dir, max_files_per_trigger)
    writer = partials_batch_writer(state_dir, rollup_path, ["event_date"], _reduce_events, _merge_events)
    return (_trigger(raw.writeStream.foreachBatch(writer)
                     .option("checkpointLocation", checkpoint_dir), available_now).start())


def event_types_daily_stream(spark: SparkSession, source_dir: str, rollup_path: str,
                             state_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run the streaming rollup over everything that has arrived; return it.

    A task counts its events in memory first, so tasks are kept small here too.
    """
    with small_tasks(spark):
        start_event_types_daily_stream(spark, source_dir, rollup_path, state_dir, checkpoint_dir).awaitTermination()
    return spark.read.schema(EVENT_TYPES_DAILY).parquet(rollup_path).select(*ROLLUP_COLUMNS)
