"""Removing passages of many words that occur more than once in the corpus.

Regions that may recur are brought together in shards. In each shard the
recurring passages are confirmed and compiled into an Aho-Corasick automaton over
words, and all regions of the shard are streamed through it to locate every
occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.regions import covered, keyed, recurring_spans, runs_hash, text_keys
from quarry.llm.rows import read_table, steps, text_bytes

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: A word with the white space after it; the first also has what stands before.
WORD_AND_SPACE = re.compile(rb"(?:\A[ \t-\r]+)?[^ \t-\r]+[ \t-\r]*")


def word_numbers(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's words as 64-bit hashes."""
    split = [t.split() for t in texts]
    return [np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words)) for words in split]


def cut_words(text: bytes, parts: list[tuple[int, int]]) -> list[bytes]:
    words = text.split()
    return [b" ".join(words[a:b]) for a, b in parts]


def locate(contents: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word spans that lie in recurring windows: region, start and end.

    Equal contents are streamed once; what is found in one holds for all of them.
    """
    place: dict[bytes, int] = {}
    which = np.array([place.setdefault(c, len(place)) for c in contents])
    copies = np.bincount(which)
    number: dict[bytes, int] = {}
    sequences = [tuple([number.setdefault(w, len(number) + 1) for w in c.split()]) for c in place]
    sizes = np.array([len(s) for s in sequences])
    every = np.fromiter((x for s in sequences for x in s), dtype=np.uint64, count=int(sizes.sum()))
    starts = sizes - window + 1
    first = np.cumsum(starts) - starts
    inside = np.arange(starts.sum()) + np.repeat(np.cumsum(sizes) - sizes - first, starts)
    _, where = np.unique(runs_hash(every, window)[inside], return_inverse=True)
    again = np.bincount(where, weights=np.repeat(copies, starts))[where] > 1

    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    edge = np.zeros(len(again) + 1, dtype=bool)
    edge[first] = edge[-1] = True
    begin = np.flatnonzero(again & (edge[:-1] | ~np.roll(again, 1)))
    end = np.flatnonzero(again & (edge[1:] | ~np.roll(again, -1))) + 1
    of = np.searchsorted(first, begin, side="right") - 1
    for i, a, b in zip(of.tolist(), (begin - first[of]).tolist(), (end - first[of]).tolist()):
        automaton.add_word(sequences[i][a:b + window - 1], b - a + window - 1)
    found = []
    if len(automaton):
        automaton.make_automaton()
        found = [(i, end + 1 - n, end + 1) for i, s in enumerate(sequences) for end, n in automaton.iter(s)]
    content, start, end = np.array(found, dtype=np.int64).reshape(-1, 3).T
    times = copies[content]
    regions = np.argsort(which, kind="stable")
    skip = np.cumsum(times) - times
    at = np.repeat((np.cumsum(copies) - copies)[content] - skip, times) + np.arange(times.sum())
    return regions[at], np.repeat(start, times), np.repeat(end, times)


def repeated_passages(rows: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where texts of ``keyed`` rows hold word sequences that start elsewhere too."""
    return recurring_spans(rows, window, min(ANCHOR_WORDS, window), word_numbers, cut_words,
                           lambda anchors, doc_ids, starts, contents: locate(contents, window), first_stays=False)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (binary) for each row of ``docs``.

    A word goes if it lies in ``window`` neighbouring words that also start
    anywhere else, in this text or another. All occurrences go, the first too.
    ``kept`` holds the remaining words with single spaces. Texts that are null,
    empty or shorter than a window keep all their words. Repeated rows are texts
    of their own, so both lose their long passages.
    """
    rows = keyed(docs)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            out = []
            for text, spans in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                words = text.split()
                if spans:
                    gone = covered(spans, len(words)).tolist()
                    left = [w for w, g in zip(words, gone) if not g]
                else:
                    left = words
                out.append((len(words), len(words) - len(left), b" ".join(left)))
            n, removed, text = zip(*out)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(text, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    return (rows.join(repeated_passages(rows, window), ["key", "size"], "left").select("doc_id", "text", "spans")
            .mapInArrow(apply, "doc_id long, n_words long, n_removed long, kept binary"))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of ``text``.

    All other columns stay, ``n_chars`` follows the text, and so does the white
    space around the words that are left. Texts without such passages, null
    ones included, stay as they are.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            pieces = WORD_AND_SPACE.findall(text.encode())
            gone = covered(found, len(pieces)).tolist()
            out.append(b"".join(p for p, g in zip(pieces, gone) if not g).decode())
        return pd.Series(out, dtype=object)

    spans = repeated_passages(keyed(docs), window)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *(
        c.alias(n) for n, c in text_keys(F.col("doc_id"), F.coalesce("text", F.lit(""))).items()))
    joined = rows.join(spans, ["key", "size"], "left")
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(
        cut(F.when(F.col("spans").isNotNull(), F.col("doc.text")).otherwise(""), F.coalesce("spans", F.array().cast("array<array<int>>"))))
    done = joined.select("doc", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return done.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def run_remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of those kept."""
    return remove_repeated_passages(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
