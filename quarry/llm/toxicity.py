"""Toxic spans by a linear-chain conditional random field.

Words are tagged clean or toxic. Document labels give word labels for training:
the words found almost only in toxic documents. The field learns how
strongly each word and each pair of neighbouring tags speaks for a toxic tag.
Forward and backward messages give every word's marginal, and the marginals give
the offending spans and the document's score.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pieces import word_keys
from quarry.llm.regions import runs_hash
from quarry.llm.rows import encoded, id_and_text, read_table, steps, text_bytes

#: Labelled documents that the field is fitted on, at most; chosen by a hash.
SAMPLE_DOCS = 4000
#: Of these, documents that the weights are fitted on.
FIT_DOCS = 1500
#: Lengths in bytes of the word beginnings that count as features beside the word.
STEM_BYTES = range(4, 10)
SPAN_MARGINAL = 0.5


def features(word: bytes) -> list[bytes]:
    """What a word is known by: itself, then its beginnings, the longest first."""
    return [word, *(word[:n] + b"-" for n in reversed(STEM_BYTES) if n <= len(word))] if word else []


def chance_of_signs(signs: int, others: int, share: float) -> float:
    """The chance that at least ``signs`` of the documents are toxic, if each one is with chance ``share``."""
    n = signs + others
    ways = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) for k in range(signs, n + 1))
    return sum(math.exp(w + k * math.log(share) + (n - k) * math.log1p(-share)) for k, w in enumerate(ways, signs))


def telling_features(docs: list[tuple[bytes, int]], least_docs: int = 5, least_precision: float = 0.8,
                     most_by_chance: float = 0.05) -> list[bytes]:
    """Words and word beginnings that tell toxic documents from clean ones.

    They are in at least ``least_docs`` toxic documents, most documents that have
    them are toxic, and so many are that chance does not explain it: of all
    features together, ``most_by_chance`` would pass by chance. How common a
    feature is among all toxic documents does not matter, so the toxic words of
    a language or topic with few documents count too.

    A document counts for a word only if it puts the word between neighbours
    that no earlier document had. So a group of copies, whole or in part, does not
    make its other words look toxic.
    """
    number: dict[bytes, int] = {b"": 0}
    rows = sorted(set(docs))
    toxic = np.array([y for _, y in rows], dtype=bool)
    if toxic.all() or not toxic.any():
        return []
    words = [np.array([0, *(number.setdefault(w, len(number)) for w in word_keys(t)), 0], dtype=np.uint64) for t, _ in rows]
    contexts = np.concatenate([runs_hash(w + np.uint64(1), 3) for w in words])
    first = np.zeros(len(contexts), dtype=bool)
    first[np.unique(contexts, return_index=True)[1]] = True
    new = np.split(first, np.cumsum([len(w) - 2 for w in words])[:-1])
    # features by number: those of word n are of[start[n]:start[n + 1]]
    sizes = np.fromiter((len(features(w)) for w in number), dtype=np.int64, count=len(number))
    start = np.concatenate([[0], np.cumsum(sizes)])
    hashes = np.fromiter((hash(f) for w in number for f in features(w)), dtype=np.int64, count=int(start[-1]))
    every, place, of = np.unique(hashes, return_index=True, return_inverse=True)
    counts = np.zeros((2, len(every)), dtype=np.int64)
    for w, fresh, y in zip(words, new, toxic.astype(int)):
        held = np.unique(w[1:-1][fresh].astype(np.int64))
        if len(held):
            counts[y, np.unique(np.concatenate([of[start[n]:start[n + 1]] for n in held]))] += 1
    clean, dirty = counts
    share = toxic.mean()
    limit = most_by_chance / max(1, np.count_nonzero(clean + dirty))
    names = list(number)
    found = []
    for f in np.flatnonzero((dirty >= least_docs) & (dirty >= least_precision * (clean + dirty))):
        if chance_of_signs(int(dirty[f]), int(clean[f]), share) <= limit:
            n = int(np.searchsorted(start, place[f], side="right")) - 1
            found.append(features(names[n])[place[f] - start[n]])
    return sorted(found)


def messages(step: np.ndarray) -> np.ndarray:
    """Running products of 2x2 matrices: row n is (1, 1) @ step[0] @ ... @ step[n], scaled to sum 1.

    The chain is cut into blocks: all blocks are multiplied through side by side,
    one pass hands the messages from block to block, another fills them in.
    """
    n = len(step)
    size = max(1, int(np.sqrt(n)))
    blocks = -(-n // size)
    padded = np.concatenate([step, np.broadcast_to(np.eye(2), (blocks * size - n, 2, 2))]).reshape(blocks, size, 2, 2)
    by_place = np.ascontiguousarray(padded.transpose(1, 2, 3, 0))
    p, q, r, t = np.ones(blocks), np.zeros(blocks), np.zeros(blocks), np.ones(blocks)
    for (a, b), (c, d) in by_place:
        p, q, r, t = p * a + q * c, p * b + q * d, r * a + t * c, r * b + t * d
        total = p + q + r + t
        p, q, r, t = p / total, q / total, r / total, t / total
    carry = np.empty((2, blocks))
    x, y = 0.5, 0.5
    for i, (a, b, c, d) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), t.tolist())):
        carry[:, i] = x, y
        x, y = x * a + y * c, x * b + y * d
        x, y = x / (x + y), y / (x + y)
    out = np.empty((size, 2, blocks))
    x, y = carry
    for i, ((a, b), (c, d)) in enumerate(by_place):
        x, y = x * a + y * c, x * b + y * d
        total = x + y
        x, y = x / total, y / total
        out[i, 0], out[i, 1] = x, y
    out = out.transpose(2, 0, 1)
    return out.reshape(-1, 2)[:n]


def marginals(weight: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance of a toxic tag, and each word pair's tag chances.

    ``weight`` is a word's log-odds of being toxic on its own, ``change`` the
    logarithms of the tag transitions. ``first`` marks the first word of each
    document, where the chain starts anew; all documents run as one chain.
    """
    if not len(weight):
        return np.zeros(0), np.zeros((0, 2, 2))
    emit = np.stack([1 / (1 + np.exp(weight)), 1 / (1 + np.exp(-weight))], axis=1)
    moves = np.where(first[:, None, None], 1.0, np.exp(change)[None])
    forward = messages(moves * emit[:, None, :])
    last = np.roll(first, -1)
    after = np.where(last[:, None, None], 1.0, np.exp(change)[None]) * np.roll(emit, -1, axis=0)[:, None, :]
    backward = messages(after[::-1].transpose(0, 2, 1))[::-1]
    both = forward * backward
    pair = np.roll(forward, 1, axis=0)[:, :, None] * moves * (emit * backward)[:, None, :]
    return both[:, 1] / both.sum(axis=1), pair / pair.sum(axis=(1, 2), keepdims=True)


class ToxicSpans:
    """A fitted field: weights of known features, of all other words, and of tag changes."""

    def __init__(self, known: dict[bytes, float], other: float, change: np.ndarray):
        self.known, self.other, self.change = known, other, change

    def weight(self, word: bytes) -> float:
        """A word's log-odds of being toxic on its own, by its longest known feature."""
        return next((self.known[f] for f in features(word) if f in self.known), self.other)

    def tag(self, texts: list[bytes]) -> list[np.ndarray]:
        """For each text, its words' chances of a toxic tag."""
        keys = [word_keys(t) for t in texts]
        by_word = {w: self.weight(w) for w in {w for ws in keys for w in ws}}
        weight = np.array([by_word[w] for ws in keys for w in ws], dtype=np.float64)
        if not keys:
            return []
        ends = np.cumsum([len(ws) for ws in keys], dtype=np.int64)
        first = np.zeros(len(weight), dtype=bool)
        first[[b - len(ws) for b, ws in zip(ends, keys) if ws]] = True
        return np.split(marginals(weight, first, self.change)[0], ends[:-1])


def fit(docs: list[tuple[bytes, int]], rounds: int = 25, rate: float = 2.0) -> ToxicSpans:
    """Fit the field by gradient steps on the log-likelihood of the word labels.

    A word of a toxic document is labelled toxic if it has a feature that tells
    toxic documents from clean ones. Without toxic documents every word scores
    near zero. Features are chosen from all given documents, weights are fitted
    on ``FIT_DOCS`` of them.
    """
    known = telling_features(docs)
    number = {f: i + 1 for i, f in enumerate(known)}
    keys = [(word_keys(t), y) for t, y in sorted(set(docs), key=lambda x: zlib.crc32(x[0]))[:FIT_DOCS]]
    keys = [(ws, y) for ws, y in keys if ws]
    by_word = {w: next((number[f] for f in features(w) if f in number), 0) for w in {w for ws, _ in keys for w in ws}}
    feature = np.array([by_word[w] for ws, _ in keys for w in ws], dtype=np.int64)
    tag = np.array([y and by_word[w] > 0 for ws, y in keys for w in ws], dtype=np.int64)
    first = np.zeros(len(feature), dtype=bool)
    first[np.cumsum([0, *(len(ws) for ws, _ in keys[:-1])])[:len(keys)]] = True
    weight, change = np.full(len(known) + 1, 2.0), np.zeros((2, 2))
    weight[0] = -12.0
    count = np.bincount(feature, minlength=len(weight)) + 1.0
    inner = ~first
    moved = np.zeros((2, 2))
    np.add.at(moved, (np.roll(tag, 1)[inner], tag[inner]), 1)
    for _ in range(rounds if len(feature) else 0):
        toxic, pair = marginals(weight[feature], first, change)
        gap = np.bincount(feature, weights=tag - toxic, minlength=len(weight))
        weight = np.clip(weight + rate * gap / (count * 0.25), -15, 15)
        expected = pair[inner].sum(axis=0)
        change = np.clip(change + 0.1 * rate * (moved - expected) / (moved + expected + 10), -3, 3)
    return ToxicSpans(dict(zip(known, weight[1:].tolist())), float(weight[0]), change)


def training_rows(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> list[tuple[bytes, int]]:
    """At most ``sample_docs`` labelled texts, half of them toxic where there are enough."""
    known = (labels.where("doc_id is not null and toxic is not null")
             .select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct())
    order = F.xxhash64("doc_id")
    picked = None
    for toxic in (0, 1):
        some = known.where(F.col("toxic") == toxic).orderBy(order, "doc_id").limit(sample_docs // 2)
        picked = some if picked is None else picked.union(some)
    texts = id_and_text(docs).join(F.broadcast(picked), "doc_id")
    return [(row.text.encode(), row.toxic) for row in texts.select("text", "toxic").limit(2 * sample_docs).collect()]


def document_score(chance: np.ndarray) -> float:
    """The chance that at least one word of the toxic spans is toxic; without spans, that of the likeliest word.

    The tiny chances of all other words are left out: over a long text they would
    add up, and length alone would make it toxic.
    """
    hot = chance[chance >= SPAN_MARGINAL]
    return float(-np.expm1(np.log1p(-np.minimum(hot, 1 - 1e-12)).sum()) if len(hot) else chance.max(initial=0.0))


def without_toxic(docs: DataFrame, model: ToxicSpans) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below one half."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([document_score(c) for some in encoded(texts) for c in model.tag(some)], dtype="float64")

    return docs.where(score(F.coalesce("text", F.lit(""))) < 0.5)


def toxic_documents(docs: DataFrame, model: ToxicSpans) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` for each row of ``docs``.

    The score is that of ``document_score``. ``spans`` lists runs of toxic
    words as (first word, words, mean marginal). A text without
    words, null or empty, scores 0 and has no spans. Repeated rows are scored
    each.
    """
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("marginal", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            scores, spans = [], []
            for chance in model.tag(text_bytes(batch.column(1))):
                scores.append(document_score(chance))
                hot = np.flatnonzero(np.diff(np.concatenate([[0], chance >= SPAN_MARGINAL, [0]]).astype(np.int8)))
                spans.append([{"first_word": a, "n_words": b - a, "marginal": float(chance[a:b].mean())}
                              for a, b in hot.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, kind)],
                                             ["doc_id", "score", "spans"])

    return id_and_text(docs).mapInArrow(
        score, "doc_id long, score double, spans array<struct<first_word int, n_words int, marginal double>>")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's labels are kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_on_tables(docs: DataFrame, labels: DataFrame) -> ToxicSpans:
    """The field fitted on labels that are not held out."""
    return fit(training_rows(docs, labels.where(~held_out())))


def run_toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, with its offending spans."""
    docs = read_table(spark, base_dir, "documents")
    found = toxic_documents(docs, fit_on_tables(docs, read_table(spark, base_dir, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
