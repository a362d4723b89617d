"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in few bits are found by pigeonhole blocks: with two blocks more than
differing bits, two blocks of a close pair are equal, so pairs are looked for
only among fingerprints that share two blocks, and then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, stars
from quarry.llm.rows import id_and_text, kept, read_table, steps, text_bytes, tiled

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints of one bucket that are compared in one piece.
BUCKET_TILE = 2048


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of lower-cased word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(words[i:i + shingle_words]), HASH_SEED) for i in range(n)),
                         dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 65536):
        bits = np.unpackbits(hashes[start:start + 65536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, for each row."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            bits = np.array([fingerprint(x, shingle_words) for x in text_bytes(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return id_and_text(docs).mapInArrow(mark, "doc_id long, bits long")


def _block_pairs(bits: Column, max_bits: int) -> Column:
    """One key for each pair of the ``max_bits + 2`` blocks of a fingerprint."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [F.shiftrightunsigned(bits, int(a)).bitwiseAND(F.lit((1 << int(b - a)) - 1))
              for a, b in zip(edges, edges[1:])]
    return F.array(*[F.struct(F.lit(i).alias("pair"), blocks[x].alias("x"), blocks[y].alias("y"))
                     for i, (x, y) in enumerate(combinations(range(len(blocks)), 2))])


def close_pairs(bits: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs within a group that differ in at most ``max_bits``.

    Rows of a group are adjacent. Rows are compared with the row 1, 2, 3 ...
    places further on, until no two rows so far apart share a group.
    """
    left, right = [], []
    for d in range(1, len(bits)):
        same = group[d:] == group[:-d]
        if not same.any():
            break
        at = np.flatnonzero(same)
        at = at[np.bitwise_count(bits[at] ^ bits[at + d]) <= max_bits]
        left.append(at)
        right.append(at + d)
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(distinct_bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at ``max_bits`` or fewer differing bits.

    A bucket gives a star for each group that it connects, not all its pairs.
    """
    keys = distinct_bits.select("bits", F.explode(_block_pairs(F.col("bits"), max_bits)).alias("key"))
    spread = tiled(keys, ["key"], "bits", BUCKET_TILE).select(
        F.xxhash64("key", "lo", "hi").alias("bucket"), "bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(bucket: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            i, j = close_pairs(bits.view(np.uint64), bucket, max_bits)
            a, b = stars(bits[i], bits[j]) if len(i) else (bits[:0], bits[:0])
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        bucket = bits = np.empty(0, dtype=np.int64)
        for batch in batches:
            bucket = np.concatenate([bucket, batch.column(0).to_numpy()])
            bits = np.concatenate([bits, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if whole:
                yield found(bucket[:whole], bits[:whole])
                bucket, bits = bucket[whole:], bits[whole:]
        if len(bucket):
            yield found(bucket, bits)

    return spread.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits``, ``component_id`` and ``root`` for each row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints of at most ``max_bits`` differing bits. Null and empty texts
    have fingerprint zero and are linked like others. Repeated rows and ids each
    keep their row; a component whose ids are all null has a null id. ``root`` is
    a fingerprint that names the component.
    """
    marked = kept(fingerprints(docs, shingle_words))
    firsts = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(firsts.select("bits"), max_bits))
    placed = kept(firsts.join(roots, firsts.bits == roots.node, "left")
                  .select("bits", F.coalesce("root", "bits").alias("root"), "first"))
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(placed.join(lowest, "root").select("bits", "component_id", "root"), "bits") \
        .select("doc_id", "bits", "component_id", "root")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates, with all columns of ``docs``.

    The row of smallest doc_id stays, one of them if it is repeated.
    """
    lowest = F.coalesce("doc_id", F.lit(-1 << 63))
    stay = (near_duplicates(docs, shingle_words, max_bits).select("root", F.struct(lowest.alias("id"), "bits").alias("row"))
            .groupBy("root").agg(F.min("row").alias("row")).select("row.id", "row.bits"))

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t.encode(), shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    # else the join's check for nulls works out every fingerprint a second time, in a second Python worker
    bits = bits.asNondeterministic()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), lowest.alias("id"),
                       bits(F.coalesce("text", F.lit(""))).alias("bits"))
    place = F.row_number().over(Window.partitionBy("id", "bits").orderBy("id"))
    return rows.join(stay, ["id", "bits"], "left_semi").withColumn("place", place).where("place = 1").select("doc.*")


def run_simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
