"""Training passages that hold test items of a benchmark.

The test items are kept in an inverted index with BM25 weights, in blocks with the
highest weight of each term. Every training passage is a query: a block-max WAND search
skips the items whose terms can't add up to the threshold, and for each item found the
passage must also hold the item's phrases and the words of both its question and its
answer. Items of similar length share passages of a length that suits them, and weights
come from the whole benchmark, so what is found for an item does not hang on how the
others are grouped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pieces import EDGE, word_keys
from quarry.llm.rows import encoded, id_and_text, kept, read_table, steps, text_bytes

#: Items of one index; a larger benchmark takes several passes over the corpus.
INDEX_ITEMS = 2048
BLOCK_ITEMS = 8
#: Passages overlap by half; items up to a power of two of words, at least this, fit in each half.
LEAST_STRIDE = 16
#: Least score, as a share of the item's score for its own text.
MIN_SCORE = 0.6
PHRASE_WORDS = 5
MIN_OVERLAP = 0.8
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
SENTENCE_END = re.compile(rb"[.!?][\"')\]]*\s+")


def question_and_answer(text: bytes) -> tuple[bytes, bytes]:
    """An item's last sentence is its answer, what stands before is the question."""
    ends = [m.end() for m in SENTENCE_END.finditer(text.strip())]
    return (text.strip()[:ends[-1]], text.strip()[ends[-1]:]) if ends else (text, text)


def phrases(words: list[bytes], length: int = PHRASE_WORDS) -> set[tuple[bytes, ...]]:
    """All runs of ``length`` neighbouring words."""
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


class Statistics:
    """What BM25 weights rest on: the items' number and mean length, and the items that hold each word."""

    def __init__(self, items: int, mean_words: float, having: dict[bytes, int]):
        self.items, self.mean_words, self.having = items, mean_words, having

    def weights(self, words: list[bytes]) -> dict[bytes, float]:
        """The share of each word in an item's score for its own text."""
        scale = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * len(words) / self.mean_words)
        found = {w: np.log(1 + (self.items - self.having[w] + 0.5) / (self.having[w] + 0.5)) * n / (n + scale)
                 for w, n in Counter(words).items() if w}
        total = sum(found.values())
        return {w: float(x / total) for w, x in found.items()}


class Postings:
    """Items of similar length by term, in blocks of ``BLOCK_ITEMS`` with the highest weight of each term."""

    def __init__(self, stride: int, items: list[tuple[int, dict[int, float]]], n_terms: int):
        self.stride, self.items = stride, [i for i, _ in items]
        self.highest = np.zeros((n_terms + 1, -(-len(items) // BLOCK_ITEMS)), dtype=np.float32)
        self.lists: dict[int, tuple[list[int], list[float], float]] = {}
        for at, (_, weights) in enumerate(items):
            for term, x in weights.items():
                self.highest[term, at // BLOCK_ITEMS] = max(self.highest[term, at // BLOCK_ITEMS], np.float32(x * (1 + 1e-6)))
                places, shares, _ = self.lists.setdefault(term, ([], [], 0.0))
                places.append(at)
                shares.append(x)
                self.lists[term] = places, shares, max(shares)
        self.held = self.highest.any(axis=1)

    def search(self, terms: list[int], least: float) -> Iterator[tuple[int, float]]:
        """Every item that the distinct ``terms`` give a score of ``least``: a block-max WAND search.

        Each term points at its next item. In the order of these items, the first at
        which the terms' highest weights add up to ``least`` is the pivot: no earlier item
        can reach it. The pivot is scored only if its block's highest weights allow it.
        """
        live = [[self.lists[t][0][0], 0, t] for t in terms if t in self.lists]
        while live:
            live.sort()
            bound, pivot = 0.0, None
            for at, _, term in live:
                bound += self.lists[term][2]
                if bound >= least - 1e-9:
                    pivot = at
                    break
            if pivot is None:
                return
            block = pivot // BLOCK_ITEMS
            before = [x for x in live if x[0] <= pivot]
            if sum(float(self.highest[x[2], block]) for x in before) < least - 1e-9:
                goal = min([(block + 1) * BLOCK_ITEMS, *(x[0] for x in live[len(before):])])
            elif live[0][0] == pivot:
                score = sum(self.lists[t][1][i] for _, i, t in before)
                if score >= least - 1e-9:
                    yield self.items[pivot], score
                goal = pivot + 1
            else:
                goal = pivot
            for x in before:
                places = self.lists[x[2]][0]
                x[1] = bisect_left(places, goal, x[1])
                x[0] = places[x[1]] if x[1] < len(places) else -1
            live = [x for x in live if x[0] >= 0]


class ItemIndex:
    """Test items, ready to be searched for. Scores are scaled so that an item scores 1 for itself."""

    def __init__(self, items: list[tuple[int | None, bytes]], statistics: Statistics | None = None):
        rows = sorted(((word_keys(t), t, i) for i, t in set(items)), key=lambda x: (len(x[0]), x[1], x[2] is None, x[2] or 0))
        rows = [r for r in rows if any(r[0])]
        if statistics is None:
            having = Counter(w for words, _, _ in rows for w in set(words))
            statistics = Statistics(len(rows), sum(len(r[0]) for r in rows) / max(1, len(rows)), having)
        self.ids = [i for _, _, i in rows]
        self.sizes = [min(len(words), PHRASE_WORDS) for words, _, _ in rows]
        self.phrases = [phrases(words, n) for (words, _, _), n in zip(rows, self.sizes)]
        self.parts = [tuple(set(word_keys(p)) for p in question_and_answer(t)) for _, t, _ in rows]
        self.number = {w: i + 1 for i, w in enumerate(sorted({w for words, _, _ in rows for w in words if w}))}
        by_stride: dict[int, list] = {}
        for at, (words, _, _) in enumerate(rows):
            stride = max(LEAST_STRIDE, 1 << (len(words) - 1).bit_length())
            by_stride.setdefault(stride, []).append((at, {self.number[w]: x for w, x in statistics.weights(words).items()}))
        self.groups = [Postings(stride, group, len(self.number)) for stride, group in by_stride.items()]


def _overlap(wanted: set, given: set) -> float:
    return len(wanted & given) / len(wanted) if wanted else 0.0


def promising(group: Postings, terms: np.ndarray, place: np.ndarray, text: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Text and number of the passages in which some block's highest weights reach the threshold.

    ``terms`` are the known words of some texts, at ``place`` in ``text``; ``before`` is the
    place at which the text has the same word before. Passage k holds strides k and k + 1.
    """
    some = group.held[terms]
    if not some.any():
        return np.empty((0, 2), dtype=np.int64)
    terms, place, text, before = terms[some], place[some], text[some], before[some]
    stride = place // group.stride
    first = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(stride, prepend=-1))
    weight = group.highest[terms]
    start = stride * group.stride
    alone = np.add.reduceat(np.where((before < start)[:, None], weight, 0), first, axis=0)
    after = np.add.reduceat(np.where((before < start - group.stride)[:, None], weight, 0), first, axis=0)
    text, stride = text[first], stride[first]
    follows = np.append((text[1:] == text[:-1]) & (stride[1:] == stride[:-1] + 1), False)
    bound = alone
    bound[follows] += after[1:][follows[:-1]]
    at = np.flatnonzero(bound.max(axis=1) >= MIN_SCORE - 1e-4)
    # a passage may also begin with a stride without known words
    lone = np.flatnonzero((after.max(axis=1) >= MIN_SCORE - 1e-4) & ~np.insert(follows[:-1], 0, False) & (stride > 0))
    return np.concatenate([np.stack([text[at], stride[at]], axis=1), np.stack([text[lone], stride[lone] - 1], axis=1)])


def _matches(index: ItemIndex, texts: list[bytes], number: dict[bytes, int]) -> Iterator[tuple[int, int, float, float, float]]:
    """Text, item, score, question and answer overlap; each pair of text and item once."""
    words = [t.split() for t in texts]
    for w in set(chain.from_iterable(words)).difference(number):
        number[w] = index.number.get(w.lower().strip(EDGE), 0)
    sizes = np.array([len(ws) for ws in words], dtype=np.int64)
    found = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=int(sizes.sum()))
    known = np.flatnonzero(found)
    if not len(known):
        return
    text = np.repeat(np.arange(len(words)), sizes)[known]
    place, terms = known - (np.cumsum(sizes) - sizes)[text], found[known]
    order = np.argsort(text * (len(index.number) + 1) + terms, kind="stable")
    same = (text[order][1:] == text[order][:-1]) & (terms[order][1:] == terms[order][:-1])
    before = np.full(len(known), -1)
    before[order[1:][same]] = place[order[:-1][same]]
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for group in index.groups:
        for i, k in promising(group, terms, place, text, before).tolist():
            given = word_keys(b" ".join(words[i][k * group.stride:(k + 2) * group.stride]))
            own = set(given)
            for item, score in group.search([index.number[w] for w in own if w in index.number], MIN_SCORE):
                if _overlap(index.phrases[item], phrases(given, index.sizes[item])) >= MIN_OVERLAP:
                    now = (score, *(_overlap(part, own) for part in index.parts[item]))
                    if min(now[1:]) >= MIN_OVERLAP:
                        best[i, item] = max(best.get((i, item), now), now)
    yield from ((i, item, *now) for (i, item), now in best.items())


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each text and test item that it holds.

    Columns: ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and
    ``answer_overlap``. A text without an item gives no row; items and texts that
    are null or have no words match nothing. Repeated rows of ``docs`` give their
    matches again. Items equal in id and text count once; texts that share an id, or have
    none, are items of their own.
    """
    found = [_search(docs, index) for index in item_indexes(benchmark)]
    return reduce(DataFrame.union, found)


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of about ``INDEX_ITEMS`` items each, which together hold all items.

    All of them weigh words by the whole benchmark.
    """
    @F.pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: word_keys(t.encode()))

    keys = keys.asNondeterministic()  # else the filter below splits every text a second time
    items = kept(benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
                 .withColumn("words", keys("text")).where(F.exists("words", lambda w: F.octet_length(w) > 0)))
    count, mean = items.agg(F.count("*"), F.avg(F.size("words"))).first()
    passes = -(-count // INDEX_ITEMS) or 1
    placed = items.withColumn("pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    each = placed.select("pass", F.explode(F.array_distinct("words")).alias("word"))
    having = kept(each.distinct().join(each.groupBy("word").count(), "word"))
    for i in range(passes):
        known = {bytes(r["word"]): r["count"] for r in having.where(F.col("pass") == i).collect()}
        some = placed.where(F.col("pass") == i).select("item_id", "text").collect()
        yield ItemIndex([(r.item_id, r.text.encode()) for r in some], Statistics(count, mean or 1.0, known))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no test item."""
    for index in item_indexes(benchmark):
        docs = docs.where(_clean(index)(F.coalesce("text", F.lit(""))))
    return docs


def _clean(index: ItemIndex):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        out, number, start = np.ones(len(texts), dtype=bool), {}, 0
        for some in encoded(texts):
            out[[start + row[0] for row in _matches(index, some, number)]] = False
            start += len(some)
        return pd.Series(out)

    return clean


def _search(docs: DataFrame, index: ItemIndex) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: dict[bytes, int] = {}
        for batch in steps(batches):
            if len(number) > 1_000_000:
                number = {}
            rows = list(_matches(index, text_bytes(batch.column(1)), number))
            if rows:
                at, item, *scores = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array([index.ids[x] for x in item], pa.int64()),
                     *(pa.array(x, pa.float64()) for x in scores)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return id_and_text(docs).mapInArrow(
        search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")


def run_contaminated(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents that hold items of the benchmark table."""
    return contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
