"""Streaming per-user call counts, kept current as call-log lines arrive.

The source folder receives Parquet files of call-log lines (``path``,
``line_no`` and the raw fields). Counts are additive, so each micro-batch's
counts are stored under its batch id and a slice's count is the sum over
batches; see :mod:`quarry.streaming.partials`. A slice is a day with all its
regions: a folder for each region and day would mean one small file for every
delivered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.calls import COUNT_COLUMNS, delivery_lines, region_user_counts
from quarry.sources.schemas import CALL_LINES, REGION_USER_COUNTS
from quarry.streaming.partials import file_stream, partials_batch_writer


def _reduce_lines(batch: DataFrame) -> DataFrame:
    return region_user_counts(delivery_lines(batch))


def _merge_counts(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("date", "region", "user_id")
            .agg(F.sum("count").alias("count")).select(*COUNT_COLUMNS))


def start_region_user_counts_stream(spark: SparkSession, source_dir: str, serving_path: str,
                                    state_dir: str, checkpoint_dir: str, available_now: bool = True,
                                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the streaming count of calls per user, region and day."""
    lines = file_stream(spark, CALL_LINES, source_dir, max_files_per_trigger)
    writer = partials_batch_writer(state_dir, serving_path, ["date"], _reduce_lines, _merge_counts)
    stream = lines.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    return stream.start()


def region_user_counts_stream(spark: SparkSession, source_dir: str, serving_path: str,
                              state_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run the streaming count over everything that has arrived; return it."""
    start_region_user_counts_stream(spark, source_dir, serving_path, state_dir, checkpoint_dir).awaitTermination()
    return spark.read.schema(REGION_USER_COUNTS).parquet(serving_path).select(*COUNT_COLUMNS)
