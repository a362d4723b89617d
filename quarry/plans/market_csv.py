"""Loading marketplace CSV exports: event table, rejected lines and daily rollup."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions import event_time, utc_date
from quarry.operators.caching import shared_result
from quarry.plans.events import TABLE_COLUMNS
from quarry.plans.rollup import write_event_types_daily
from quarry.sinks.tables import write_partitioned
from quarry.sources.csv import QUOTING, read_records
from quarry.sources.schemas import MARKET_EVENTS

BAD = "_bad"


def parse_market_lines(lines: DataFrame) -> DataFrame:
    """The columns of the event table beside ``line``, and whether the line is ``good``.

    A line is good if it has one field for each declared column, its numbers read as
    numbers and its event time is real. Empty fields are null.
    """
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in MARKET_EVENTS) + f", {BAD} string"
    fields = F.from_csv("line", F.lit(declared), {**QUOTING, "columnNameOfCorruptRecord": BAD})
    parsed = lines.select("line", fields.alias("f")).select("line", "f.*").withColumn("event_time", event_time("event_time"))
    return (parsed.withColumn("event_date", utc_date("event_time"))
            .select("line", *TABLE_COLUMNS, (F.col(BAD).isNull() & F.col("event_time").isNotNull()).alias("good")))


def load_market_csv(spark: SparkSession, source: str, events_path: str, rejects_path: str, rollup_path: str,
                    multi_line: bool = True) -> DataFrame:
    """Load the CSV files below ``source`` into three tables and return the rollup.

    Each line is parsed once. Good ones go to the event table, partitioned by
    ``event_date``; all others go, as they are, to the reject table (one column
    ``line``). The rollup is built from the stored events. All three tables are
    replaced, so a rerun over the same files gives the same tables. Exports without
    line breaks inside fields load faster with ``multi_line=False``, which splits
    large files over tasks.
    """
    with shared_result(parse_market_lines(read_records(spark, source, multi_line)), StorageLevel.DISK_ONLY) as parsed:
        write_partitioned(parsed.where("good").select(*TABLE_COLUMNS), events_path, "event_date")
        parsed.where("not good").select("line").write.mode("overwrite").parquet(rejects_path)
    return write_event_types_daily(spark.read.parquet(events_path), rollup_path)
