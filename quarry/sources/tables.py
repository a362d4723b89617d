"""Readers for stored tables: Parquet folders and catalog tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from quarry.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema.

    The declared schema makes the reader skip footer-based schema merging and
    keeps column types fixed even if a file was written with narrower ones.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def scan_table(spark: SparkSession, table: str, partition: Column | str | None = None,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Scan a catalog table, optionally one partition predicate and a projection.

    A predicate on a partition column prunes directories before any file is
    opened; other predicates reach the Parquet reader as pushed filters.
    """
    df = spark.table(table)
    if partition is not None:
        df = df.where(partition)
    if columns is not None:
        df = df.select(*columns)
    return df
