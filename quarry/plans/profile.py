"""Table profiles from catalog statistics, and text word counts."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession, types as T

from quarry.operators.aggregates import word_count
from quarry.sources.tables import read_table, table_path

DOMAIN_TABLES = ["market_events", "city_events", "tracks", "drop_files", "call_lines"]

PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("size_bytes", T.LongType()),
])

_STATS = re.compile(r"(\d+) bytes(?:, (\d+) rows)?")


def register_table(spark: SparkSession, name: str, location: str, database: str = "quarry_profile") -> str:
    """Register stored Parquet data as a catalog table; returns its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    qualified = f"{database}.{name}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{location}'")
    return qualified


def table_statistics(spark: SparkSession, table: str) -> tuple[int, int]:
    """Collect catalog statistics for ``table``; returns (bytes, rows).

    ``ANALYZE TABLE`` runs a counting job on the executors and stores the
    result in the catalog, where the planner uses it for join choices too.
    """
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Statistics'").collect()
    match = _STATS.search(info[0]["data_type"]) if info else None
    if not match:
        raise RuntimeError(f"no statistics recorded for {table}")
    return int(match.group(1)), int(match.group(2) or 0)


def profile_tables(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Row count, column count, column names and stored size per table.

    ``tables`` maps names to catalog tables. Only table metadata reaches the
    driver: one statistics row per table.
    """
    rows = []
    for name, table in tables.items():
        size, count = table_statistics(spark, table)
        columns = spark.table(table).columns
        rows.append((name, count, len(columns), columns, size))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def run_profile_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile the five domain tables stored under ``base_dir``."""
    tag = hashlib.sha256(base_dir.encode()).hexdigest()[:16]  # tells folders of one name apart
    tables = {}
    for name in DOMAIN_TABLES:
        location = table_path(base_dir, name)
        tables[name] = register_table(spark, f"{name}_{tag}", location)
    return profile_tables(spark, tables)


def run_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies over the stored ``documents`` texts."""
    return word_count(read_table(spark, base_dir, "documents"), "text")


# DuckDB statement of the word count, over a view ``documents``.
WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY ALL
"""
