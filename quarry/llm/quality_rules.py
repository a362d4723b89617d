"""Rejecting texts whose statistics are unlike those of their language and source.

Texts that fail plain limits go first. Of the rest, each language and source gets a
minimum-covariance-determinant estimate: the centre and spread of the three quarters
of its texts that lie closest together, which junk cannot pull away. Texts too far
from the centre, measured by that spread, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.regions import runs_hash
from quarry.llm.rows import kept, read_table, steps, text_bytes

LEAST_WORDS = 20
REPEAT_WORDS = 8
REPEATED_PERCENT = 30
#: The part of a group's texts that the estimate rests on, in percent.
CORE_PERCENT = 75
#: Squared distance that one in 2,000 texts would exceed if the statistics were normal.
FARTHEST = 20.0
#: What the core's covariance is too small by, for four normal statistics and 75 percent.
CORE_FACTOR = 1.485
#: Deviations of short texts count less: by half in variance at this many words.
SHORT_WORDS = 50
#: Texts of least spread that each group is thought to hold besides its own.
PRIOR_TEXTS = 20
#: Statistics are whole thousandths, so that sums do not depend on their order.
SCALE = 1000
#: Log mean word length, and roots of shares of symbols, repeated lines and repeated
#: words, each with the least spread that counts as one.
STATISTICS = {
    "ln(greatest(word_chars, 1) / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.1,
    "sqrt(n_dup_lines / greatest(n_lines, 1))": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}
GROUP = ["lang", "source"]
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
#: Bytes that only continue a character.
CONTINUING = bytes(range(0x80, 0xC0))
_P = len(STATISTICS)


def repeated_words(words: list[bytes], window: int = REPEAT_WORDS) -> int:
    """Words that lie in runs of ``window`` words found at least twice."""
    runs = runs_hash(np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64), window)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    again = times[which] > 1
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[:len(again)] += again
    change[window:window + len(again)] -= again
    return int((np.cumsum(change) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, SPACE + CONTINUING)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the ``MEASURES`` of each row of ``docs``."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = zip(*map(measure, text_bytes(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3),
                                              *(pa.array(c, pa.int64()) for c in found)], names)

    names = ["doc_id", *GROUP, *MEASURES]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP))
    return rows.mapInArrow(walk, "doc_id long, lang string, source string, " + ", ".join(f"{m} long" for m in MEASURES))


def _deviations(rows: DataFrame) -> DataFrame:
    """``y0``, ``y1`` ...: each statistic's distance from its group's median, less for short texts."""
    for i, formula in enumerate(STATISTICS):
        rows = rows.withColumn(f"x{i}", F.round(F.expr(formula) * SCALE).cast("long"))
    each = rows.select(*GROUP, F.posexplode(F.array(*(f"x{i}" for i in range(_P)))).alias("i", "x"))
    upto = Window.partitionBy(*GROUP, "i").orderBy("x")
    medians = (each.groupBy(*GROUP, "i", "x").agg(F.count("*").alias("n"))
               .withColumn("before", F.sum("n").over(upto)).withColumn("all", F.sum("n").over(Window.partitionBy(*GROUP, "i")))
               .where("2 * before >= all").groupBy(*GROUP)
               .agg(*(F.min(F.when(F.col("i") == i, F.col("x"))).alias(f"m{i}") for i in range(_P))))
    weight = F.sqrt(F.col("n_words") / (F.col("n_words") + SHORT_WORDS))
    return rows.join(medians, GROUP).select(
        "doc_id", *GROUP, *MEASURES, *(F.round((F.col(f"x{i}") - F.col(f"m{i}")) * weight).cast("long").alias(f"y{i}") for i in range(_P)))


def _squared_distance() -> Column:
    """From a row's deviations to the ``centre`` it is joined with, under ``precision``."""
    off = [F.col(f"y{i}") - F.col("centre")[i] for i in range(_P)]
    return sum(F.col("precision")[_P * i + j] * off[i] * off[j] for i in range(_P) for j in range(_P))


def _sums(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Number of texts, sums and products of their deviations."""
    y = [F.col(f"y{i}") for i in range(_P)]
    return cells.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * c).alias(f"s{i}") for i, c in enumerate(y)),
                                    *(F.sum(F.col("n") * y[i] * y[j]).alias(f"p{i}{j}") for i in range(_P) for j in range(i, _P)))


def _estimates(sums: DataFrame, factor: float) -> DataFrame:
    """``centre``, ``precision`` and ``size`` (log determinant of the covariance) of each row of sums."""
    least = np.diag([(SCALE * s) ** 2 for s in STATISTICS.values()])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False).astype(float)
            n = column("n")[:, None]
            mean = np.stack([column(f"s{i}") for i in range(_P)], axis=1) / n
            products = np.stack([column(f"p{min(i, j)}{max(i, j)}") for i in range(_P) for j in range(_P)], axis=1)
            spread = (products / n).reshape(-1, _P, _P) - mean[:, :, None] * mean[:, None, :]
            weight = (n / (n + PRIOR_TEXTS))[:, :, None]
            covariance = factor * (weight * spread + (1 - weight) * least) + least
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in (*GROUP, "start")), pa.array(list(mean)),
                 pa.array(list(np.linalg.inv(covariance).reshape(-1, _P * _P))), pa.array(np.linalg.slogdet(covariance)[1])],
                [*GROUP, "start", "centre", "precision", "size"])

    return sums.mapInArrow(fit, "lang string, source string, start int, centre array<double>, precision array<double>, size double")


def _closer(cells: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimates from the texts closest to the given ones: one concentration step.

    Distances are cut into fine steps, and whole steps are taken until the core is full.
    """
    step = F.floor(64 * F.log2(_squared_distance() + 0.001)).alias("step")
    keys = [*GROUP, "start"]
    by_step = _sums(cells.join(estimates, GROUP).select("*", step), [*keys, "step"])
    upto = Window.partitionBy(*keys).orderBy("step")
    core = (by_step.withColumn("before", F.sum("n").over(upto) - F.col("n"))
            .withColumn("all", F.sum("n").over(Window.partitionBy(*keys)))
            .where(F.col("before") * 100 < F.col("all") * CORE_PERCENT))
    names = [c for c in by_step.columns if c not in (*keys, "step")]
    return _estimates(core.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in names)), CORE_FACTOR)


def core_estimates(cells: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``centre`` and ``precision`` of each group's tightest core.

    ``cells`` are distinct vectors of deviations with their number ``n``. The search
    starts from the medians and from all texts, and takes steps until no core gets
    tighter; the tighter of the two counts.
    """
    scales = [(SCALE * s) ** -2 for s in STATISTICS.values()]
    first = cells.select(*GROUP).distinct().select(
        *GROUP, F.lit(0).alias("start"), F.array(*[F.lit(0.0)] * _P).alias("centre"),
        F.array(*(F.lit(scales[i] if i == j else 0.0) for i in range(_P) for j in range(_P))).alias("precision"),
        F.lit(float("inf")).alias("size"))
    every = _estimates(_sums(cells, GROUP).withColumn("start", F.lit(1)), 1.0).withColumn("size", F.lit(float("inf")))
    best = kept(_closer(cells, first.unionByName(every)))
    while True:
        tighter = kept(_closer(cells, best))
        old = best.select(*GROUP, "start", F.col("size").alias("old"))
        if not tighter.join(old, [*GROUP, "start"]).where("size < old - 0.001").limit(1).count():
            break
        best = tighter
    order = Window.partitionBy(*GROUP).orderBy("size", "start")
    return best.withColumn("place", F.row_number().over(order)).where("place = 1").select(*GROUP, "centre", "precision")


def judge(docs: DataFrame, farthest: float = FARTHEST) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``distance`` and ``kept`` for each row of ``docs``.

    ``base_failed`` texts have under 20 words, or lie by more than 30 percent in
    repeated runs of 8 words; null and empty texts are among them. They enter no
    estimate and have no distance. Others are kept up to the squared distance
    ``farthest``. A null language or source is a group like others. In small groups and
    groups of equal texts the least spreads decide. Repeated rows count one by one.
    """
    rows = kept(measured(docs).withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))))
    sound = kept(_deviations(rows.where("not base_failed")))
    cells = kept(sound.groupBy(*GROUP, *(f"y{i}" for i in range(_P))).agg(F.count("*").alias("n")))
    told = sound.join(core_estimates(cells), GROUP).select("doc_id", *MEASURES, _squared_distance().alias("distance"))
    return (told.withColumn("base_failed", F.lit(False)).withColumn("kept", F.col("distance") <= farthest)
            .unionByName(rows.where("base_failed").select("doc_id", *MEASURES, "base_failed", F.lit(False).alias("kept")),
                         allowMissingColumns=True))


def good_documents(docs: DataFrame, farthest: float = FARTHEST) -> DataFrame:
    """The kept rows of ``docs`` with all their columns; ``doc_id`` must be unique and not null."""
    return docs.join(judge(docs, farthest).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
