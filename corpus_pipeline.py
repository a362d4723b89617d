"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables folder) and
returns the documents it keeps, in the columns it got; the last returns token
ids. ``run`` stores what a step returns before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, decontamination, phrase_dedup, simhash, toxicity
from quarry.llm.rows import kept, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity field, fitted on the labels, scores below one half."""
    return toxicity.without_toxic(docs, toxicity.fit_on_tables(docs, read_table(spark, base_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints."""
    return simhash.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without passages that occur more than once."""
    return phrase_dedup.without_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id``, ``ids``, and the ``text`` decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    return byte_bpe.encode_and_decode(docs, ranks).select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, base_dir))
    return docs
