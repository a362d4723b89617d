"""Exactly-once rollups kept current from a stream of arriving files.

Each micro-batch is reduced to partial rows keyed by the rollup's keys plus
the columns its measures need, and written under its batch id, partitioned by
the rollup's slice columns. A replayed batch (after a failure between the
write and the checkpoint commit) overwrites its own partials, so nothing is
counted twice. After the partials are written, only the slices the batch
touched are recomputed from all partials of those slices and swapped into the
serving table. Late rows simply touch an older slice; nothing is dropped for
lateness and no state grows in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, functions as F

from quarry.sinks.tables import overwrite_partitions_at


def rows_of_slices(rows: DataFrame, slices: DataFrame) -> DataFrame:
    """The rows of ``rows`` that belong to one of ``slices``, which holds each slice's columns once.

    A flat list of values for each column prunes partitions, however many slices there
    are; of several columns, a join then keeps the combinations that occur.
    """
    for column in slices.columns:
        rows = rows.where(F.col(column).isin([r[0] for r in slices.select(column).distinct().collect()]))
    return rows.join(F.broadcast(slices), slices.columns, "left_semi") if len(slices.columns) > 1 else rows


def file_stream(spark, schema, source_dir: str, max_files_per_trigger: int | None):
    """A stream of arriving Parquet files; a batch takes all that wait unless a number is given."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def partials_batch_writer(
    partials_path: str,
    serving_path: str,
    slice_cols: Sequence[str],
    reduce_batch: Callable[[DataFrame], DataFrame],
    merge_partials: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Build a ``foreachBatch`` function maintaining ``serving_path``.

    ``reduce_batch`` turns a raw micro-batch into partial rows that include
    ``slice_cols``; ``merge_partials`` turns all partial rows of some slices
    into their final serving rows (also with ``slice_cols``).
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partial = reduce_batch(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        overwrite_partitions_at(partial, partials_path, [*slice_cols, "batch_id"])
        # Read with the partials' own schema so partition values keep their
        # types instead of being inferred from folder names.
        stored = spark.read.schema(partial.schema).parquet(partials_path)
        written = stored.where(F.col("batch_id") == batch_id)
        touched = written.select(*slice_cols).distinct()
        if touched.isEmpty():
            return
        affected = rows_of_slices(stored, touched)
        overwrite_partitions_at(merge_partials(affected.drop("batch_id")), serving_path, list(slice_cols))

    return write_batch
