"""Shared helpers: reading tables, walking Arrow batches, tiling large groups."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_folder

#: Bytes of text that one step inside a task works on at a time.
STEP_BYTES = 4 << 20
#: Makes Spark delete a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_remembered: dict[Hashable, object] = {}


def worker_memory(owner: Hashable, make: Callable[[], object] = dict) -> object:
    """What this Python worker remembers for ``owner``, made when first asked for.

    Spark hands workers on from stage to stage, so what earlier owners left is dropped
    first: a worker never holds the memory of two operators.
    """
    if owner not in _remembered:
        forget()
        _remembered[owner] = make()
    return _remembered[owner]


def forget() -> None:
    """Drop what this worker remembers.

    Besides the busy workers, Spark keeps as many idle ones for a minute. Operators that
    others follow call this at the end of each task.
    """
    _remembered.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


def make_room() -> None:
    """Give back memory before a group of rows; much cheaper than ``forget`` if nothing is remembered."""
    if _remembered:
        forget()
    pa.default_memory_pool().release_unused()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` below ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with null texts as empty ones.

    Other columns never reach the operators, so their names cannot clash.
    """
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    Parquet keeps wide intermediate results several times smaller than a
    checkpoint of the rows, and survives lost executors in the same way. The
    shuffle files behind the result are deleted as soon as it is written.
    """
    path, conf = run_folder(df.sparkSession, "steps"), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def encoded(texts: Iterable[str], size: int = STEP_BYTES) -> Iterator[list[bytes]]:
    """Texts as UTF-8 bytes, about ``size`` bytes of them at a time."""
    held, total = [], 0
    for text in texts:
        held.append(text.encode())
        total += len(held[-1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def steps(batches: Iterator[pa.RecordBatch], size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches of (doc_id, text) so that each holds about ``size`` bytes of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
        ends = np.cumsum(lengths)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size)))
            yield batch.slice(start, stop - start)
            start = stop


def tiled(rows: DataFrame, key: list[str], item: str, tile_rows: int) -> DataFrame:
    """Spread each group over pairs of tiles so that any two of its rows meet.

    Groups of one row are left out. A group of n rows is cut into
    ``ceil(n / tile_rows)`` tiles by a hash of ``item``; each row goes to every
    pair of tiles (``lo``, ``hi``) that includes its own ``tile``. So no task
    holds more than about two tiles, however large the group is.
    """
    sizes = (rows.groupBy(*key).count().where("count > 1")
             .select(*key, F.ceil(F.col("count") / tile_rows).cast("int").alias("_tiles")))
    tile = F.pmod(F.xxhash64(item), F.col("_tiles")).cast("int")
    return (rows.join(sizes, key)
            .withColumn("tile", tile)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
            .withColumn("lo", F.least("tile", "_other"))
            .withColumn("hi", F.greatest("tile", "_other"))
            .drop("_other", "_tiles"))
