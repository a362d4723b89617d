"""Drawing the documents that look most like a target set.

Texts are bags of hashed words and word pairs. Each hash bucket has a gain: how
much more frequent it is in the target texts than in the corpus. A document's
weight is its mean gain, and random noise turns the order of weights into a draw
without replacement in proportion to the documents' importance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice
from math import floor, log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.rows import id_and_text, kept, read_table, steps, text_bytes

BUCKETS = 10_000
MAX_WORDS = 2
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
#: Lower-cases A to Z; keeps digits, letters and bytes of other scripts; blanks the rest.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def feature_buckets(text: bytes, buckets: int = BUCKETS, max_words: int = MAX_WORDS) -> tuple[int, list[int]]:
    """The number of words, and the bucket of every run of 1 to ``max_words`` words."""
    words = text.translate(WORD_BYTES).split()
    sums = list(map(crc32, words))
    found = [x % buckets for x in sums]
    spaced = [b" " + w for w in words] if max_words > 1 else []
    for n in range(1, max_words):
        sums = list(map(crc32, islice(spaced, n, None), sums))
        found += [x % buckets for x in sums]
    return len(words), found


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, max_words: int = MAX_WORDS) -> DataFrame:
    """``bucket`` and ``count`` over all texts of ``docs``; buckets without features are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in steps(batches):
            for text in text_bytes(batch.column(1)):
                total.update(feature_buckets(text, buckets, max_words)[1])
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.int64())],
                                         ["bucket", "count"])

    return (id_and_text(docs.select(F.lit(0).alias("doc_id"), "text")).mapInArrow(count, "bucket int, count long")
            .groupBy("bucket").agg(F.sum("count").alias("count")))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, max_words: int = MAX_WORDS) -> list[int]:
    """Each bucket's log ratio of target to corpus frequency, in thousandths, rounded down.

    One is added to each count, so empty tables and unseen buckets have a gain too.
    Only the ``buckets`` sums of each table come to the driver.
    """
    corpus, wanted = (dict(map(tuple, bucket_counts(t, buckets, max_words).collect())) for t in (docs, target))
    all_corpus, all_wanted = (float(sum(t.values()) + buckets) for t in (corpus, wanted))
    return [floor(1000 * log((wanted.get(b, 0) + 1) * all_corpus / ((corpus.get(b, 0) + 1) * all_wanted)))
            for b in range(buckets)]


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths that depends on the document's id alone."""
    h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: list[int], max_words: int = MAX_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` for each row of ``docs``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = gains.__getitem__
        for batch in steps(batches):
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                n_words, found = feature_buckets(text, len(gains), max_words)
                weight = sum(map(gain, found)) // max(1, len(found))
                out.append((doc_id, n_words, len(found), weight, weight + noise(doc_id, seed)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def ranked(rows: DataFrame, score: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``rank`` (from 1) by the whole number ``score`` descending, then ``order``.

    Counts of each score place the rows of a score as a whole, so that no task
    has to hold more than one score's rows.
    """
    counts = rows.groupBy(score).agg(F.count("*").alias("_n"))
    before = counts.select(score, (F.sum("_n").over(Window.orderBy(F.desc(score))) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy(score).orderBy(*order))
    return rows.join(before, score).withColumn("rank", F.col("_before") + place).drop("_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS, max_words: int = MAX_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row of ``docs``.

    Of the documents with ``least_words`` words, ``percent`` in a hundred are drawn:
    those of highest score, ties to the smaller doc_id. Others have a null rank.
    Null and empty texts have no features and weight 0. Repeated rows count and are
    drawn one by one; null ids come before others of the same score. An empty
    target gives each document its weight against an even spread over the buckets.
    """
    scored = kept(weigh(docs, bucket_gains(docs, target, buckets, max_words), max_words, seed))
    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = ranked(eligible, "score", [F.asc("doc_id"), F.desc("weight"), F.desc("n_features")]) \
        .withColumn("rank", F.when(F.col("rank") <= eligible.count() * percent // 100, F.col("rank")))
    return drawn.unionByName(scored.where(F.col("n_words") < least_words), allowMissingColumns=True) \
        .select("doc_id", "n_features", "weight", "score", "rank")


def drawn_documents(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; ``doc_id`` must be unique and not null."""
    ids = resample(docs, target, **settings).where("rank is not null").select("doc_id")
    return docs.join(ids, "doc_id", "left_semi").select(docs.columns)


def run_resample_towards_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight, score and rank of every document, drawn towards the benchmark's texts."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
