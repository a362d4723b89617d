"""Marketplace clickstream: parsing, ingest split and cleaning.

Raw events arrive as text times. ``parse_market_events`` turns them into the
shape of the day-partitioned table (``event_time`` timestamp, ``event_date``)
that every time-based report reads; at scale those reports run over the
stored table, where a date predicate prunes whole partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions import event_time, utc_date
from quarry.session import run_folder
from quarry.sinks.tables import write_partitioned
from quarry.sources.schemas import MARKET_EVENTS
from quarry.sources.tables import read_table

RAW_COLUMNS = [f.name for f in MARKET_EVENTS.fields]
TABLE_COLUMNS = RAW_COLUMNS + ["event_date"]


def with_parsed_time(raw: DataFrame) -> DataFrame:
    """Add ``_ts``, the parsed UTC event time (null when unreadable)."""
    return raw.withColumn("_ts", event_time("event_time"))


def parse_market_events(raw: DataFrame) -> DataFrame:
    """Rows with a readable event time, as the ingested table holds them.

    ``event_time`` becomes a timestamp and ``event_date`` its UTC date; every
    other column is copied unchanged, repeated rows included.
    """
    parsed = with_parsed_time(raw).where(F.col("_ts").isNotNull())
    return (parsed.withColumn("event_time", F.col("_ts"))
            .withColumn("event_date", utc_date("_ts"))
            .select(*TABLE_COLUMNS))


def market_event_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows without a readable event time, unchanged."""
    return with_parsed_time(raw).where(F.col("_ts").isNull()).select(*RAW_COLUMNS)


def ingest_market_events(raw: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Load raw events into a table partitioned by ``event_date``.

    The table at ``table_path`` is replaced, so a rerun over the same input
    gives the same table. Rows without an event time go, unchanged, to the
    reject table at ``rejects_path``. Returns the stored table.
    """
    spark = raw.sparkSession
    write_partitioned(parse_market_events(raw), table_path, "event_date")
    market_event_rejects(raw).write.mode("overwrite").parquet(rejects_path)
    return spark.read.parquet(table_path).select(*TABLE_COLUMNS)


def deduplicate_market_events(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row, all nine columns compared as they are.

    The aggregate behind ``dropDuplicates`` collapses copies inside each task
    before the shuffle, so even a large group of copies moves as one row.
    """
    return raw.dropDuplicates()


def run_ingest_market_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest ``market_events`` into a fresh day-partitioned table."""
    folder = run_folder(spark, "ingest_market_events")
    raw = read_table(spark, base_dir, "market_events")
    return ingest_market_events(raw, f"{folder}/market_events", f"{folder}/market_event_rejects")


def run_market_event_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of ``market_events`` that the ingest sets aside."""
    return market_event_rejects(read_table(spark, base_dir, "market_events"))


def run_deduplicate_market_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows of ``market_events``."""
    return deduplicate_market_events(read_table(spark, base_dir, "market_events"))


def load_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed events of ``market_events`` (rows with a readable time)."""
    return parse_market_events(read_table(spark, base_dir, "market_events"))


# --- DuckDB statements of the same results, over a view ``market_events`` ----

# Raw rows with their parsed UTC event time ``ts`` (null when unreadable).
MARKET_EVENTS_TIMED_SQL = """
SELECT *, CASE WHEN regexp_full_match(trim(event_time),
    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?')
  THEN try_strptime(substr(trim(event_time), 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts
FROM market_events
"""

# Parsed events as the ingested table holds them.
PARSED_MARKET_EVENTS_SQL = f"""
SELECT ts AS event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, CAST(ts AS DATE) AS event_date
FROM ({MARKET_EVENTS_TIMED_SQL}) WHERE ts IS NOT NULL
"""

MARKET_EVENT_REJECTS_SQL = f"""
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session
FROM ({MARKET_EVENTS_TIMED_SQL}) WHERE ts IS NULL
"""

DISTINCT_MARKET_EVENTS_SQL = "SELECT DISTINCT * FROM market_events"
