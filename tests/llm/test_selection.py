"""Collocations, quality rules and resampling against brute force, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import collocations, importance_sampling, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, count int, times int, score int"


def made_up_texts() -> list[tuple]:
    """Invented rows: frequent phrases, copies, nulls, repeated ids, odd characters, junk."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéÉAB9", k=rng.randint(1, 6))) for _ in range(60)]
    prose = lambda n: " ".join(w + rng.choice(["", "", "", ",", ".\n", "\t"]) for w in rng.choices(words, k=n))
    fixed = ["new york city hall", "Of the", "of the people", "a b c d e f", "la la la la la la"]
    rows = []
    for i in range(220):
        text = " ".join(prose(rng.randint(3, 30)) + " " + rng.choice(fixed) for _ in range(4))
        rows.append((i, text, rng.choice(["en", "de", None, "xx"]), f"s{i % 3}"))
    rows += [(300 + i, rows[0][1], "en", "s0") for i in range(40)]
    rows += [(400, None, "en", None), (401, "", None, "s1"), (402, " \t\n", "de", "s1"), (403, "one", "solo", "s1"),
             (404, "z" * 3000 + " x" * 400, "en", "s1"), (405, "\x1c \x85 日本語 it's $$$ ### |", "en", "s1"),
             (7, "other text", "en", "s1"), rows[3], (None, rows[4][1], "en", "s2"), (None, None, None, None)]
    rows += [(500 + i, " ".join(w + "$$$###" for w in rng.choices(words, k=40)), "en", "s0") for i in range(3)]
    rows += [(510, "\n".join(["same line of text here"] * 30), "en", "s0")]
    return [(*r, 1, 2, 3) for r in rows]


ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, least, percent, top) -> set[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= percent * f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in gone:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize("bucket_bytes", [collocations.BUCKET_BYTES, 3000])
def test_collocations_equal_counting_every_phrase(docs, bucket_bytes, monkeypatch):
    monkeypatch.setattr(collocations, "BUCKET_BYTES", bucket_bytes)
    got = collocations.collocations(docs, least=6, top=150).collect()
    want = plain_collocations(ROWS, 6, 80, 150)
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want


def test_sort_finds_every_frequent_prefix():
    rng = np.random.default_rng(3)
    grid, times = rng.integers(1, 6, (4, 3000)), rng.integers(1, 4, 3000)
    grid[2:, :500] = 0
    want = Counter()
    for row, n in zip(grid.T.tolist(), times.tolist()):
        for k in range(1, 5):
            if row[k - 1]:
                want[tuple(row[:k])] += n
    assert dict(collocations.frequent_prefixes(grid, times, 40)) == {p: n for p, n in want.items() if n >= 40}
    whole = dict(collocations.frequent_prefixes(grid, times, 10**9, whole=3))
    assert whole == {p: n for p, n in want.items() if len(p) < 3}


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def plain_features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text).encode())
    runs = words + [a + b" " + b for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r) % 10000 for r in runs]


def test_resampling_equals_the_definition(spark, docs):
    target = [("of the people 9",), (None,), ("New York city hall, éÉ",)]
    s, t = (Counter(b for x in texts for b in plain_features(x)[1]) for texts in ([r[1] for r in ROWS], [r[0] for r in target]))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    want = []
    for doc_id, text, *_ in ROWS:
        n, found = plain_features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        want.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n))
    long = sorted((r for r in want if r[4] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = [(*r[:4], i) for i, r in enumerate(long[:len(long) * 25 // 100], 1)]
    want = drawn + [(*r[:4], None) for r in long[len(drawn):] + [r for r in want if r[4] < 20]]
    got = importance_sampling.resample(docs, spark.createDataFrame(target, "text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_resampling_without_documents_or_target(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    assert importance_sampling.resample(none, docs).collect() == []
    assert importance_sampling.resample(docs, none).count() == len(ROWS)


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            n < 20 or 100 * len(inside) > 30 * n)


def test_measures_equal_brute_force_and_junk_is_rejected(docs):
    got = quality_rules.judge(docs).collect()
    names = [*quality_rules.MEASURES[:5], "base_failed"]
    assert sorted(((r.doc_id, *(r[n] for n in names)) for r in got), key=repr) == \
        sorted(((r[0], *plain_measures(r[1])) for r in ROWS), key=repr)
    kept = {r.doc_id: r.kept for r in got}
    assert not any(kept[i] for i in (400, 401, 403, 500, 501, 502, 510))
    fine = [r for r in got if not r.base_failed and r.doc_id is not None and r.doc_id < 400]
    assert sum(r.kept for r in fine) >= 0.99 * len(fine)


def test_core_ignores_outliers_and_leaves_clean_texts(spark):
    rng = np.random.default_rng(1)
    clean = np.round(rng.multivariate_normal([40, 0, 0, 0], np.diag([60, 30, 30, 30]) ** 2, 700)).astype(int)
    junk = np.round(rng.multivariate_normal([2500, 2000, 0, 0], np.eye(4) * 100, 150)).astype(int)
    rows = [("en", "s", *map(int, r), 1) for r in np.concatenate([clean, junk])]
    cells = spark.createDataFrame(rows, "lang string, source string, y0 long, y1 long, y2 long, y3 long, n long")
    found = quality_rules.core_estimates(cells).first()
    assert np.abs(np.array(found.centre) - [40, 0, 0, 0]).max() < 15
    precision = np.array(found.precision).reshape(4, 4)
    far = lambda x: np.einsum("ij,jk,ik->i", x - found.centre, precision, x - found.centre)
    assert far(clean).max() < quality_rules.FARTHEST < far(junk).min()


def test_quality_of_an_empty_table(spark):
    assert quality_rules.judge(spark.createDataFrame([], SCHEMA)).collect() == []
