"""Table writers: whole-table replace, partition append and partition replace.

A partitioned catalog table is a view over its current version, which is a stored
table of its own. Replacing slices builds the next version beside it and then points
the view to it, so readers see all slices change at once. Versions share the folders
of slices that did not change; keep the earlier ones, as dropping them drops those.

All writers keep the session as they found it: a setting a write needs is set
for that write only and restored afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
import datetime as dt
from urllib.parse import unquote
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from quarry.session import shared_root

#: Bytes of files, and of shuffled rows, that one task of a table write reads. Sorted or
#: counted in memory, compressed rows take many times that.
FILE_BYTES, SHUFFLE_BYTES = 16 << 20, 8 << 20


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for the duration of a block, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """While this lasts, tasks stay small however large the table is that is written."""
    with (session_conf(spark, "spark.sql.files.maxPartitionBytes", f"{FILE_BYTES}b"),
          session_conf(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", f"{SHUFFLE_BYTES}b")):
        yield


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database part of ``db.table`` if it does not exist."""
    parts = table.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {'.'.join(parts[:-1])}")


def write_table(df: DataFrame, table: str) -> None:
    """Replace a catalog table, creating its database if needed."""
    ensure_database(df.sparkSession, table)
    df.write.mode("overwrite").saveAsTable(table)


def write_partitioned(df: DataFrame, path: str, by: str | Sequence[str], fmt: str = "parquet") -> None:
    """Replace everything at ``path`` with ``df`` partitioned by ``by``.

    A rebalance on the partition columns lets adaptive execution cut a large
    partition into several evenly sized files and merge small ones, instead
    of sending each partition value to a single task. Tasks stay small however
    large ``df`` is, as each sorts its rows by partition.
    """
    cols = [by] if isinstance(by, str) else list(by)
    with small_tasks(df.sparkSession):
        (df.hint("rebalance", *cols).write.mode("overwrite")
           .option("partitionOverwriteMode", "static")
           .partitionBy(*cols).format(fmt).save(path))


def overwrite_partitions_at(df: DataFrame, path: str, by: str | Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions of ``path`` that occur in ``df``.

    Other partitions stay as they are, and an empty ``df`` changes nothing.
    """
    cols = [by] if isinstance(by, str) else list(by)
    with small_tasks(df.sparkSession):
        (df.hint("rebalance", *cols).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*cols).format(fmt).save(path))


def create_partitioned_table(spark: SparkSession, table: str, schema: StructType,
                             by: Sequence[str], location: str | None = None) -> None:
    """Create an empty Parquet table partitioned by ``by`` if it does not exist."""
    ensure_database(spark, table)
    if not spark.catalog.tableExists(table):
        version = _create_version(spark, table, schema, by, location)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {table} AS SELECT * FROM {version}")


def _create_version(spark: SparkSession, table: str, schema: StructType, by: Sequence[str],
                    location: str | None = None) -> str:
    version = f"{table}_{uuid.uuid4().hex[:12]}"
    if "." not in version:
        version = f"{spark.catalog.currentDatabase()}.{version}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in by)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {version} ({cols}) USING parquet PARTITIONED BY ({parts}){where}")
    return version


def current_version(spark: SparkSession, table: str) -> str:
    """The stored table behind ``table``; a plain table is its own."""
    view = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'View Text'").collect()
    return view[0].data_type.rsplit(" ", 1)[-1] if view else table


def _publish(spark: SparkSession, table: str, version: str) -> None:
    spark.sql(f"ALTER VIEW {table} AS SELECT * FROM {version}")


def partition_columns(spark: SparkSession, version: str) -> list[str]:
    """The columns that a stored table is partitioned by."""
    return [c.name for c in spark.catalog.listColumns(version) if c.isPartition]


def _partition_folders(spark: SparkSession, version: str, depth: int) -> dict[tuple[str, ...], str]:
    """The folder of each partition that holds files, by its ``column=value`` parts."""
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    folders = [unquote(r.folder) for r in spark.table(version).select(folder.alias("folder")).distinct().collect()]
    return {tuple(f.split("/")[-depth:]): f for f in folders}


def _partition_values(parts: Iterable[str]) -> dict[str, str | None]:
    pairs = (part.split("=", 1) for part in parts)
    return {k: None if v == "__HIVE_DEFAULT_PARTITION__" else unquote(v) for k, v in pairs}


def _in_table_order(df: DataFrame, table: str) -> DataFrame:
    """Reorder columns to the table's order, since ``insertInto`` is positional."""
    return df.select(*[F.col(f"`{c}`") for c in df.sparkSession.table(table).columns])


def _balanced(df: DataFrame, version: str) -> DataFrame:
    """``df`` in table order, with few files for each partition and no oversized task."""
    by = partition_columns(df.sparkSession, version)
    ordered = _in_table_order(df, version)
    return ordered.hint("rebalance", *by) if by else ordered


def append_partitions(df: DataFrame, table: str) -> None:
    """Append rows to a partitioned catalog table."""
    version = current_version(df.sparkSession, table)
    with small_tasks(df.sparkSession):
        _balanced(df, version).write.insertInto(version, overwrite=False)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of a catalog table that occur in ``df``.

    ``mode('overwrite').saveAsTable`` would drop every other partition; a
    dynamic ``insertInto`` keeps them.
    """
    spark = df.sparkSession
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"), small_tasks(spark):
        version = current_version(spark, table)
        _balanced(df, version).write.insertInto(version, overwrite=True)


def _literal(value: object) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "null" if value is None else str(value)


def _partition_spec(values: dict[str, object]) -> str:
    return "PARTITION (" + ", ".join(f"`{k}` = {_literal(v)}" for k, v in values.items()) + ")"


def drop_partition(spark: SparkSession, table: str, spec: dict[str, object]) -> None:
    """Drop one partition of a catalog table; no error if it is absent."""
    spark.sql(f"ALTER TABLE {current_version(spark, table)} DROP IF EXISTS {_partition_spec(spec)}")


def replace_slices(df: DataFrame, table: str, replaced: Callable[[dict[str, str | None]], bool]) -> None:
    """Replace whole slices of a partitioned catalog table with ``df``, all at once.

    A slice is a partition. ``df`` is computed once and written to a new
    version. Slices that neither occur in ``df`` nor are ``replaced`` (asked with
    their values as text) keep their folders in it. Only then readers are
    pointed to the new version. A run that fails before leaves the table as it
    was, and rerunning gives the same table.
    """
    spark = df.sparkSession
    old = current_version(spark, table)
    by = partition_columns(spark, old)
    new = _create_version(spark, table, spark.table(old).schema, by)
    with small_tasks(spark):
        _balanced(df, new).write.insertInto(new, overwrite=False)
    written = _partition_folders(spark, new, len(by))
    held = [f"{_partition_spec(values)} LOCATION {_literal(folder)}"
            for parts, folder in _partition_folders(spark, old, len(by)).items()
            if parts not in written and not replaced(values := _partition_values(parts))]
    if held:
        spark.sql(f"ALTER TABLE {new} ADD {' '.join(held)}")
    _publish(spark, table, new)


def insert_if_absent(df: DataFrame, table: str, keys: Iterable[str]) -> DataFrame:
    """Append the rows of ``df`` whose key the table does not hold yet.

    Existing rows are never updated. The rows to add are found with a left
    anti join on the keys, against the partitions that ``df`` has rows for; a
    rerun adds nothing. ``df`` must hold each key once. Returns the rows that
    were added.
    """
    keys = list(keys)
    spark = df.sparkSession
    shared_root(spark)
    given = df.checkpoint(eager=True)
    version = current_version(spark, table)
    existing = spark.table(version)
    for column in set(partition_columns(spark, version)) & set(keys):
        existing = existing.where(F.col(column).isin([r[0] for r in given.select(column).distinct().collect()]))
    # Materialise the new rows before appending: evaluated lazily afterwards
    # they would be compared with the grown table and come out empty.
    fresh = given.join(existing.select(*keys), keys, "left_anti").checkpoint(eager=True)
    append_partitions(fresh, table)
    return fresh
