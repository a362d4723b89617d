"""JDBC sinks: append, and transactional slice replacement via a staging table.

Credentials never travel as arguments: they are read from the session
settings ``spark.quarry.jdbc.user`` and ``spark.quarry.jdbc.password`` (set by
the deployment, for example in ``spark-defaults.conf``), or from the
``QUARRY_JDBC_USER`` and ``QUARRY_JDBC_PASSWORD`` environment settings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def jdbc_properties(spark: SparkSession, driver: str | None = None) -> dict[str, str]:
    """Connection properties with credentials taken from configuration."""
    user = spark.conf.get("spark.quarry.jdbc.user", None) or os.environ.get("QUARRY_JDBC_USER")
    password = spark.conf.get("spark.quarry.jdbc.password", None) or os.environ.get("QUARRY_JDBC_PASSWORD")
    props = {}
    if user:
        props["user"] = user
    if password:
        props["password"] = password
    if driver:
        props["driver"] = driver
    return props


def write_jdbc(df: DataFrame, url: str, table: str, column_types: str | None = None,
               driver: str | None = None, partitions: int | None = None) -> None:
    """Append ``df`` to a database table, creating it if it does not exist.

    ``column_types`` (for example ``"date DATE, region VARCHAR(10)"``) sets
    the types used when the table is created. ``partitions`` caps the number
    of parallel connections.
    """
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=jdbc_properties(df.sparkSession, driver))


def replace_slices_jdbc(df: DataFrame, url: str, table: str, slice_cols: Sequence[str],
                        slices: DataFrame, connect: Callable[[], object],
                        driver: str | None = None) -> None:
    """Replace (date, region)-style slices of a database table atomically.

    The new rows are written in parallel to a uniquely named staging table.
    Then one transaction, on a DB-API connection from ``connect``, deletes
    every requested slice and inserts the staged rows, so readers see the old
    or the new slices, never a mix, and a failure before the commit leaves
    the table as it was. The requested ``slices`` (bounded by the reload's
    range) are the only rows that reach the driver.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").jdbc(url, staging, properties=jdbc_properties(df.sparkSession, driver))
    cols = ", ".join(f'"{c}"' for c in df.columns)
    where = " AND ".join(f'"{c}" = %s' for c in slice_cols)
    keys = [tuple(r) for r in slices.select(*slice_cols).distinct().collect()]
    conn = connect()
    try:
        cur = conn.cursor()
        for key in keys:
            cur.execute(f"DELETE FROM {table} WHERE {where}", key)
        cur.execute(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        cur.execute(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
