"""Text operators against brute force, on rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from quarry.llm import (byte_bpe, decontamination, phrase_dedup, regions, simhash, suffix_dedup,
                        token_counts, token_files, toxicity)
from quarry.llm.components import connected_components

SCHEMA = "doc_id long, text string, key string, spans int"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)


def made_up_texts() -> list[tuple]:
    """Invented rows: copies, shared passages, nulls, repeated ids, odd characters, a very long word."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, long = prose(60), prose(900)
    texts = [prose(80) for _ in range(25)]
    texts += [texts[0], texts[0], texts[1] + " end", shared, prose(20) + " " + shared + " " + prose(10), long,
              long[:3000] + "x" + long[3001:], long + " " + long, None, "", " \n\t", "one", "it's  ÉÉ 日本語 \x1c\x85 42",
              "z" * 5000, "ab " * 400]
    texts += [prose(5) + " " + shared + " " + prose(5) for _ in range(15)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[4]), (None, None), (7, "other text")]
    return [(i, t, "clash", 1) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3).cache()


def as_bytes(docs) -> list[tuple]:
    return [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]


def encoding() -> tiktoken.Encoding:
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


def ordered(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


def test_byte_bpe_equals_the_library_and_decodes_back(docs):
    own = encoding()
    want = [(i, own.encode_ordinary(t.decode()), t) for i, t in as_bytes(docs)]
    got = [(r.doc_id, list(r.ids), bytes(r.decoded)) for r in byte_bpe.encode_and_decode(docs, RANKS).collect()]
    assert ordered(got) == ordered(want)


def test_byte_bpe_of_very_long_words_equals_the_library():
    rng = random.Random(4)
    codec, own = byte_bpe.Codec(byte_bpe.read_ranks(RANKS)), encoding()
    long = ["".join(rng.choices(letters, k=100_000)) for letters in ("abcdefghijklmnopqrstuvwxyz", "ACGT", "z", "-")]
    some = ["".join(rng.choices(rng.choice(["ab", "etaoin", "-=*", "é日本", "z", " \t"]), k=rng.randint(80, 700))) for _ in range(500)]
    texts = [*long, *some, "日本" * 20_000, "ÃÂ" * 3_000]
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in codec.encode(texts)] == [own.encode_ordinary(x) for x in texts]


def test_section_counts_add_up_and_split_at_lines(spark, docs):
    own = encoding()
    found = token_counts.section_token_counts(docs, RANKS)
    assert found.groupBy().sum("n_tokens").first()[0] == sum(len(own.encode_ordinary(t.decode())) for _, t in as_bytes(docs))
    rows = spark.createDataFrame([(1, "é b\n\nlast")], "doc_id long, text string")
    assert [(r.section, r.start, r.length) for r in token_counts.section_token_counts(rows, RANKS).collect()] == \
        [(0, 0, 4), (1, 4, 1), (2, 5, 4)]


def test_token_files_round_trip(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_token_files(docs, f"{tmp_path}/ids", path)
    got = token_files.read_token_files(spark, f"{tmp_path}/ids", "ids array<long>", lambda ids: ids.tolist()).collect()
    got.sort(key=lambda r: r.start)
    own = Tokenizer.from_file(path)
    want = [(i, own.encode(t.decode(), add_special_tokens=False).ids + [1]) for i, t in as_bytes(docs)]
    assert ordered((r.doc_id, r.ids) for r in got) == ordered(want)
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17])
def test_packed_ids_can_be_read_from_any_position(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert token_files.unpack(packed, bits, 333, 777).tolist() == ids[333:777].tolist()


def test_simhash_groups_equal_brute_force(docs):
    rows = simhash.near_duplicates(docs).collect()
    bits = np.array([r.bits for r in rows]).view(np.uint64)
    linked = np.bitwise_count(bits[:, None] ^ bits[None]) <= simhash.MAX_BITS
    for _ in range(6):
        linked = linked.astype(float) @ linked > 0
    for row, near in zip(rows, linked):
        assert row.component_id == min((rows[j].doc_id for j in np.flatnonzero(near) if rows[j].doc_id is not None), default=None)
    stay = simhash.one_of_each(docs)
    assert stay.columns == docs.columns and stay.count() == len({tuple(near) for near in linked})


def test_fingerprints_are_worked_out_once_for_each_row(docs, capsys):
    simhash.one_of_each(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython [") == 1


def test_repeated_passages_equal_brute_force(docs):
    texts = [(i, t.split()) for i, t in as_bytes(docs)]
    seen = Counter(tuple(w[j:j + 35]) for _, w in texts for j in range(len(w) - 34))
    want = []
    for i, words in texts:
        gone = [any(seen[tuple(words[k:k + 35])] > 1 for k in range(max(0, j - 34), min(j, len(words) - 35) + 1)) for j in range(len(words))]
        want.append((i, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g)))
    got = [(r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in phrase_dedup.remove_repeated_passages(docs).collect()]
    assert ordered(got) == ordered(want)
    cut = phrase_dedup.without_repeated_passages(docs)
    assert cut.columns == docs.columns
    assert ordered((r.doc_id, b" ".join((r.text or "").encode().split())) for r in cut.collect()) == ordered((w[0], w[3]) for w in want)


def test_earlier_strings_equal_brute_force(docs):
    first: dict[bytes, tuple] = {}
    want = []
    for i, text in sorted(as_bytes(docs.dropDuplicates(["doc_id"])), key=lambda x: -1 if x[0] is None else x[0]):
        gone = bytearray(len(text))
        for j in range(len(text) - 99):
            if first.setdefault(text[j:j + 100], (i, j)) != (i, j):
                gone[j:j + 100] = b"\1" * 100
        runs = sum(1 for j in range(len(gone)) if gone[j] and not (j and gone[j - 1]))
        want.append((i, len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    got = suffix_dedup.remove_earlier_strings(docs.dropDuplicates(["doc_id"])).collect()
    assert ordered((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == ordered(want)


def test_busy_anchors_are_taken_apart(spark, docs, monkeypatch):
    """Many texts share a passage between words of their own; no shard gets all their regions."""
    rng = random.Random(8)
    own = lambda: " ".join(str(rng.random()) for _ in range(40))
    shared = " ".join(str(i) for i in range(50))
    rows = phrase_dedup.keyed(spark.createDataFrame([(i, f"{own()} {shared} {own()}") for i in range(200)], "doc_id long, text string"))
    monkeypatch.setattr(regions, "SHARD_ROWS", 20)

    def shard(anchors, doc_ids, starts, contents):
        assert np.unique(anchors, return_counts=True)[1].max() <= 20
        return phrase_dedup.locate(contents, 35)

    found = regions.recurring_spans(rows, 35, 8, phrase_dedup.word_numbers, phrase_dedup.cut_words, shard, first_stays=False).collect()
    assert len(found) == 200
    assert all(np.flatnonzero(regions.covered(r.spans, 130)).tolist() == list(range(40, 90)) for r in found)
    monkeypatch.setattr(regions, "SHARD_ROWS", 1)
    test_repeated_passages_equal_brute_force(docs)
    test_earlier_strings_equal_brute_force(docs)


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(500):
        symbols = [rng.randint(0, rng.choice([0, 1, 3])) for _ in range(rng.randint(1, 40))]
        assert suffix_dedup.suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_contaminated_texts(spark):
    item = "Which of the seven grey rivers turns north before the old mill? The river Arne does so."
    rows = [(1, "Before. " + item + " After.", "clash"), (2, item.upper().replace(" ", "\n"), "clash"), (3, "The river Arne does so.", "clash"),
            (4, "Which of the seven grey rivers turns north before the old mill? Nobody knows.", "clash"), (5, None, "clash"),
            (None, "word " * 3000 + item, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    tests = spark.createDataFrame([(9, item), (9, item), (10, None), (None, item), (11, "...")], "item_id long, text string")
    assert ordered((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, tests).collect()) == \
        ordered([(i, k) for i in (1, 2, None) for k in (9, None)])
    assert {r.doc_id for r in decontamination.without_contaminated(docs, tests).collect()} == {3, 4, 5}
    assert decontamination.contaminated(docs, tests.limit(0)).count() == 0


def test_search_returns_every_item_above_the_threshold():
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.6)) % 400}".encode() for _ in range(20_000)]
    items = [(i, b" ".join(rng.sample(words, rng.randint(3, 40)))) for i in range(150)]
    index = decontamination.ItemIndex(items)
    texts = {i: set(decontamination.word_keys(t)) for i, t in items}
    having = Counter(w for ws in texts.values() for w in ws)
    mean = sum(len(t.split()) for _, t in items) / len(items)
    for least in (0.2, 0.6):
        for _ in range(60):
            passage = set(rng.sample(words, 50)) | set(rng.choice(items)[1].split()[:rng.randint(0, 40)])
            got = {index.ids[i]: x for g in index.groups for i, x in g.search([index.number[w] for w in passage if w in index.number], least)}
            want = {}
            for i, text in items:
                n = Counter(text.split())
                part = {w: math.log(1 + (150 - having[w] + 0.5) / (having[w] + 0.5)) * c / (c + 1.2 * (0.25 + 0.75 * n.total() / mean))
                        for w, c in n.items()}
                share = sum(x for w, x in part.items() if w in passage) / sum(part.values())
                if share >= least:
                    want[i] = share
            assert got.keys() == want.keys() and all(abs(got[i] - want[i]) < 1e-9 for i in got)


def test_an_unrelated_long_item_changes_no_match(spark):
    """Invented texts: an item whose halves lie far apart, and its whole text at every place of a document."""
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    item = prose(20) + "? " + prose(12) + "."
    question, answer = item.split("? ")
    rows = [(i, prose(i) + " " + item + " " + prose(50)) for i in range(0, 130, 7)]
    docs = spark.createDataFrame([*rows, (1000, question + "? " + prose(1500) + " " + answer)], "doc_id long, text string")
    items = [(1, item), (2, prose(30)), (3, prose(9))]
    for given in (items, [*items, (4, prose(3000))]):
        tests = spark.createDataFrame(given, "item_id long, text string")
        found = decontamination.contaminated(docs, tests).collect()
        assert ordered((r.doc_id, r.item_id) for r in found) == ordered((i, 1) for i, _ in rows)


def brute_marginals(weight: np.ndarray, change: np.ndarray) -> np.ndarray:
    n, total, toxic = len(weight), 0.0, np.zeros(len(weight))
    for number in range(1 << n):
        tags = np.array([number >> i & 1 for i in range(n)])
        chance = np.exp(weight @ tags + sum(change[a, b] for a, b in zip(tags, tags[1:])))
        total, toxic = total + chance, toxic + chance * tags
    return toxic / total


def test_marginals_equal_brute_force():
    rng = np.random.default_rng(2)
    weight, change = rng.normal(size=17), rng.normal(size=(2, 2))
    first = np.isin(np.arange(17), [0, 1, 9])
    want = np.concatenate([brute_marginals(w, change) for w in np.split(weight, [1, 9])])
    assert np.allclose(toxicity.marginals(weight, first, change)[0], want)


def test_toxicity_on_held_out_labels(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.toxic_documents(docs, toxicity.fit_on_tables(docs, labels)).join(labels.where(toxicity.held_out()), "doc_id").collect()
    assert sum((r.score >= 0.5) == r.toxic for r in found) / len(found) > 0.94


def test_toxic_words_of_a_small_language_count():
    """Invented texts: 400 toxic ones of one language, 18 of another, and as many clean ones."""
    rng = random.Random(3)
    docs = []
    for letters, n, sign in (("abcde", 400, "grubzok"), ("uvwxy", 18, "mifplut")):
        words = ["".join(rng.choices(letters, k=3)) for _ in range(100)]
        docs += [(" ".join([*rng.choices(words, k=8), *[sign] * toxic, *rng.choices(words, k=8)]).encode(), toxic)
                 for toxic in (0, 1) for _ in range(n)]
    found = toxicity.telling_features(docs)
    assert {b"grubzok", b"mifplut"} <= set(found)
    assert {f[:4] for f in found} == {b"grub", b"mifp"}


def test_length_alone_does_not_make_a_text_toxic():
    model = toxicity.ToxicSpans({b"grubzok": 5.0}, -12.0, np.zeros((2, 2)))
    clean = b"word " * 1_000_000
    assert [toxicity.document_score(c) >= 0.5 for c in model.tag([clean, clean + b"grubzok"])] == [False, True]


def test_connected_components_of_a_long_chain(spark):
    edges = [(i + 1, i) for i in range(60)] + [(100, 200), (200, 300), (7, 7), (500, 500)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 200: 100, 300: 100, 500: 500}
