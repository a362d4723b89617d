"""Phrases whose words go together more often than their parts suggest.

Every place where a phrase may start is a suffix of a piece of text. Suffixes are
sent to tasks by their leading words, and each task sorts pointers to its suffixes
with a multikey three-way quicksort: suffixes that agree in their first words are
one partition, whose size is the count of that phrase. Partitions too small to hold
a frequent phrase are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarry.llm.rows import kept, read_table, steps, text_bytes

MAX_WORDS = 4
LEAST_COUNT = 30
COVERED_PERCENT = 80
TOP_PHRASES = 2000
#: Bytes of text whose suffixes are sorted together, about a million suffixes.
BUCKET_BYTES = 6 << 20
#: Not a byte of UTF-8, so it can stand for the end of a piece.
END = b"\xff"
#: Lower-cases A to Z and marks the characters at which texts are cut into pieces.
PIECE_BYTES = bytes(b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def suffixes(texts: list[bytes], max_words: int = MAX_WORDS) -> tuple[list[bytes], np.ndarray]:
    """The distinct words, and for each place a row of the next words' numbers.

    Number 0 is ``END``; it fills rows that reach the end of their piece.
    """
    tokens = END.join(texts).translate(PIECE_BYTES).replace(END, b" \xff ").split()
    names = list(dict.fromkeys([END, *tokens]))
    number = dict(zip(names, range(len(names))))
    every = np.zeros(len(tokens) + max_words - 1, dtype=np.int64)
    every[:len(tokens)] = np.fromiter(map(number.__getitem__, tokens), dtype=np.int64, count=len(tokens))
    places = np.flatnonzero(every)
    grid = np.zeros((max_words, len(places)), dtype=np.int64)
    grid[0] = every[places]
    for k in range(1, max_words):
        grid[k] = np.where(grid[k - 1] > 0, every[np.minimum(places + k, len(every) - 1)], 0)
    return names, grid


def merged(grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct suffixes of a grid, and how often each occurs."""
    code = grid[0]
    for row in grid[1:-1]:
        code = np.unique(code * (row.max(initial=0) + 1) + row, return_inverse=True)[1]
    last = code * (grid[-1].max(initial=0) + 1) + grid[-1]
    _, first, times = np.unique(last, return_index=True, return_counts=True)
    return grid[:, first], times


class Routes:
    """Which leading words decide where a suffix goes.

    ``busy`` holds, in order, the routes of prefixes with so many suffixes that a
    further word has to tell those apart.
    """

    def __init__(self, lang: str, names: list[bytes], busy: np.ndarray):
        self.start = np.uint64(xxh64_intdigest(lang.encode()))
        self.words = np.fromiter(map(xxh64_intdigest, names), dtype=np.uint64, count=len(names))
        self.busy = busy

    def longer(self, route: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The routes of prefixes that go on with ``words``."""
        mixed = (route ^ self.words[words]) * _MIX
        return mixed ^ mixed >> np.uint64(31)

    def of(self, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each suffix's route, and how many words it took."""
        route = self.longer(np.full(grid.shape[1], self.start), grid[0])
        depth = np.ones(grid.shape[1], dtype=np.int32)
        at = np.arange(grid.shape[1])
        for words in grid[1:]:
            at = at[np.isin(route[at], self.busy)]
            route[at] = self.longer(route[at], words[at])
            depth[at] += 1
        return route, depth

    def frequent(self, grid: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Routes of prefixes that at least ``least`` suffixes share, and their counts."""
        at = np.flatnonzero(np.bincount(grid[0])[grid[0]] >= least)
        route = np.full(len(at), self.start)
        for words in grid[:-1]:
            route = self.longer(route, words[at])
            found, which, times = np.unique(route, return_inverse=True, return_counts=True)
            yield found[times >= least], times[times >= least]
            stay = times[which] >= least
            route, at = route[stay], at[stay]


def frequent_prefixes(grid: np.ndarray, times: np.ndarray, least: int, whole: int = 1) -> Iterator[tuple[tuple, int]]:
    """Word sequences with which suffixes of ``grid`` begin, and how many begin so.

    A multikey three-way quicksort of pointers: a word in the middle splits a
    partition into smaller, equal and larger ones, and equal ones are split by their
    next word. Partitions of fewer than ``least`` suffixes are abandoned, but not
    before ``whole`` words, where other tasks may hold the rest of them.
    """
    stack = [(np.arange(len(times)), 0, ())] if len(times) else []
    while stack:
        at, depth, prefix = stack.pop()
        enough = 1 if depth + 1 < whole else least
        keys = grid[depth][at]
        pivot = np.sort(keys[::len(keys) // 9 + 1])[len(keys) // (len(keys) // 9 + 1) // 2]
        for side in (keys < pivot, keys > pivot):
            part = at[side]
            if len(part) and times[part].sum() >= enough:
                stack.append((part, depth, prefix))
        if pivot:
            same = at[keys == pivot]
            size = int(times[same].sum())
            if size >= enough:
                found = (*prefix, int(pivot))
                yield found, size
                if depth + 1 < len(grid):
                    stack.append((same, depth + 1, found))


def _by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of each language in every few MB of (lang, text) rows."""
    for batch in steps(batches, BUCKET_BYTES):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            texts.setdefault(lang, []).append(text)
        yield from texts.items()


def busy_prefixes(texts: DataFrame, buckets: int, max_words: int) -> tuple[np.ndarray, dict[str, int]]:
    """Routes of prefixes that would fill much of a bucket, and each language's words.

    A chunk of text reports a prefix that starts a given share of its suffixes. What
    chunks leave out adds up to less than that share of all suffixes, so a prefix
    with twice the share is always found. As only prefixes reported that often count,
    there are at most ``4 * buckets`` for each length.
    """
    share = 1 / (4 * buckets)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, chunk in _by_lang(batches):
            names, grid = suffixes(chunk, max_words)
            found = list(Routes(lang, names, np.empty(0, np.uint64)).frequent(grid, share * grid.shape[1]))
            route = np.concatenate([f[0] for f in found]) if found else np.empty(0, np.uint64)
            times = [grid.shape[1], *(np.concatenate([f[1] for f in found]) if found else [])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(times)), pa.array([None, *route.view(np.int64).tolist()], pa.int64()),
                 pa.array(times, pa.int64())], ["lang", "route", "times"])

    found = kept(texts.mapInArrow(report, "lang string, route long, times long")
                 .groupBy("lang", "route").agg(F.sum("times").alias("times")))
    words = {r.lang: r.times for r in found.where("route is null").collect()}
    busy = found.where(F.col("route").isNotNull() & (F.col("times") >= share * sum(words.values()))).select("route")
    return np.sort(np.array([r.route for r in busy.collect()], dtype=np.int64).view(np.uint64)), words


def phrase_counts(texts: DataFrame, busy: np.ndarray, buckets: int, least: int, max_words: int) -> DataFrame:
    """``lang``, ``phrase`` and ``times`` of all phrases that occur ``least`` times."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, chunk in _by_lang(batches):
            names, grid = suffixes(chunk, max_words)
            grid, times = merged(grid)
            route, depth = Routes(lang, names, busy).of(grid)
            place = (route % np.uint64(buckets)).astype(np.int64) * (max_words + 1) + depth
            order = np.argsort(place, kind="stable")
            edges = np.flatnonzero(np.diff(place[order], prepend=-1, append=-1)).tolist()
            out = []
            for a, b in zip(edges, edges[1:]):
                at = order[a:b]
                used, codes = np.unique(np.append(grid[:, at].ravel(), 0), return_inverse=True)
                out.append((lang, int(place[at[0]]) // (max_words + 1), int(depth[at[0]]),
                            b" ".join([names[i] for i in used.tolist()]),
                            codes[:-1].astype("<u2" if len(used) < 65536 else "<u4").tobytes(),
                            times[at].astype("<u4").tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], columns)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows)
                for row in zip(*(c.to_pylist() for c in batch.slice(i, 1).columns)))
        for (lang, _, depth), parts in groupby(rows, lambda row: row[:3]):
            number: dict[bytes, int] = {END: 0}
            grids, times = [], []
            for *_, words, codes, many in parts:
                known = np.array([number.setdefault(w, len(number)) for w in words.split(b" ")], dtype=np.int32)
                times.append(np.frombuffer(many, dtype="<u4"))
                kind = "<u2" if len(known) < 65536 else "<u4"
                grids.append(known[np.frombuffer(codes, dtype=kind).reshape(max_words, -1)])
            names = list(number)
            found = [(b" ".join([names[w] for w in p]).decode(), n) for p, n in frequent_prefixes(
                np.concatenate(grids, axis=1), np.concatenate(times).astype(np.int64), least, depth)]
            if found:
                phrases, sizes = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(phrases), pa.array(sizes, pa.int64())],
                    ["lang", "phrase", "times"])

    columns = ["lang", "bucket", "depth", "words", "codes", "times"]
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    sent = texts.mapInArrow(send, "lang string, bucket long, depth int, words binary, codes binary, times binary")
    return (sent.repartition("lang", "bucket").sortWithinPartitions("lang", "bucket", "depth")
            .mapInArrow(sort, "lang string, phrase string, times long")
            .groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= least))


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT,
                 top: int = TOP_PHRASES, max_words: int = MAX_WORDS) -> DataFrame:
    """The phrases of 2 to ``max_words`` words that stick together most, for each language.

    ``score`` is ``2000000 * a / (l + r)``, rounded down, where the phrase occurs ``a``
    times and its two parts ``l`` and ``r`` times; of all ways to cut it the lowest
    score counts. Phrases go if a longer one holds them and has ``covered_percent`` of
    their occurrences. ``n`` counts the language's words. Null texts have none, a null
    language is ``und``; each repeated row counts. Ties go to the more frequent phrase,
    then in byte order. Without phrases of ``least`` occurrences there are no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    busy, words_of = busy_prefixes(texts, buckets, max_words)
    counts = kept(phrase_counts(texts, busy, buckets, least, max_words))

    words = F.split("phrase", " ")
    longer = counts.withColumn("words", words).where(F.size("words") > 1)
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: _joined(F.col("words"), i, k))))
    inside = (longer.where(F.size("words") > 2).select("lang", F.explode(spans).alias("phrase"), "times")
              .groupBy("lang", "phrase").agg(F.max("times").alias("around")))
    wide = lambda c: F.col(c).cast("decimal(30,0)")
    left = longer.join(inside, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (wide("around") * 100 < wide("times") * covered_percent))

    cuts = left.select("lang", "phrase", F.col("times").alias("a"), "words",
                       F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    part = lambda side: counts.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("times").alias(side))
    scored = (cuts.withColumn("l_part", _joined(F.col("words"), 1, F.col("cut")))
              .withColumn("r_part", _joined(F.col("words"), F.col("cut") + 1, F.size("words") - F.col("cut")))
              .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
              .withColumn("score", F.expr("(2000000 * cast(a as decimal(30,0))) div (cast(l as decimal(30,0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
              .select("lang", "phrase", "a", "low.l", "low.r", "low.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = docs.sparkSession.createDataFrame(list(words_of.items()), "lang string, n long")
    return (scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(read_table(spark, base_dir, "documents"))
