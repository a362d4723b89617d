"""Removing long byte strings that already occurred earlier in the corpus.

Regions that may recur are brought together in shards, and the suffixes of a
shard are sorted, so that equal strings become neighbours. Sorting takes linear
time: suffixes are grouped by their Lyndon prefixes, and the order of the groups
gives the order within each group. The sort runs on phrases of a word or a few,
whose order then settles the order of the positions inside phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.regions import covered, keyed, recurring_spans
from quarry.llm.rows import read_table, steps, text_bytes

WINDOW_BYTES = 100
ANCHOR_BYTES = 32
#: Phrases end at a space before a byte of odd value: about every other word.
PHRASE_END = re.compile(rb"(?<= )(?=[" + b"".join(re.escape(bytes([i])) for i in range(1, 256, 2)) + rb"])")


def lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int]]:
    """For each suffix, where its group starts in sorted order, and its Lyndon prefix's length.

    Groups begin as equal first symbols. The highest group is final: its prefixes
    can't grow. Each member extends the prefix of the nearest earlier suffix in a
    lower group, which moves to a new group above its old one; with more repeats,
    further up. Then the next group below is taken.
    """
    n = len(symbols)
    order = sorted(set(symbols))
    members: dict[int, list[int]] = {}
    by_symbol: dict[int, list[int]] = {x: [] for x in order}
    for i, x in enumerate(symbols):
        by_symbol[x].append(i)
    group, previous = [0] * n, [-1] * n
    size, length, ends = {}, {}, {}
    at = 0
    for x in order:
        some = by_symbol[x]
        members[at], size[at], length[at] = some, len(some), 1
        for i in some:
            group[i] = at
        ends[at + len(some)] = at
        at += len(some)
    top = n
    while top:
        now = ends[top]
        repeats: dict[int, int] = {}
        for i in sorted(i for i in members.pop(now) if group[i] == now):
            p = i - 1
            while p >= 0 and group[p] > now:
                p = previous[p]
            if p >= 0 and group[p] == now:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                repeats[p] = repeats.get(p, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for p, k in repeats.items():
            moved.setdefault((-group[p], k), []).append(p)
        # from the highest number of repeats down, each set takes the upper end of its group
        for (old, k) in sorted(moved, reverse=True):
            some, old = moved[old, k], -old
            end = old + size[old]
            new = end - len(some)
            grown = length[old] + k * length[now]
            if new == old:
                members[old], length[old] = some, grown
                continue
            size[old] -= len(some)
            ends[new], ends[end] = old, new
            members[new], size[new], length[new] = some, len(some), grown
            for p in some:
                group[p] = new
        top = now
    return group, [length[g] for g in group]


def suffix_array(symbols: list[int]) -> list[int]:
    """The starts of all suffixes in ascending order.

    Suffixes of one group differ only in what follows their Lyndon prefix. That
    is a smaller suffix, so it is in place first and places them in turn.
    """
    n = len(symbols)
    group, length = lyndon_groups(symbols)
    follows: list[list[int]] = [[] for _ in range(n + 1)]
    for i, k in enumerate(length):
        follows[i + k].append(i)
    out, free = [0] * n, dict.fromkeys(group, 0)
    for r in range(-1, n):
        for i in follows[n if r < 0 else out[r]]:
            g = group[i]
            out[g + free[g]] = i
            free[g] += 1
    return out


def equal_windows(contents: list[bytes], window: int) -> np.ndarray:
    """The number of its class of equal windows, for every window of every content in turn.

    A content is cut into phrases. Windows are ordered by the rest of the phrase
    they start in and the rank of the suffix at the next phrase; windows that are
    equal are then neighbours, which is checked byte by byte.
    """
    words = [PHRASE_END.split(c) for c in contents]
    number = {w: i + 1 for i, w in enumerate(sorted({w for one in words for w in one}))}
    symbols = [x for one in words for x in (*(number[w] for w in one), 0)]
    rank = np.empty(len(symbols), dtype=np.int64)
    rank[suffix_array(symbols)] = np.arange(len(symbols))

    rests: dict[bytes, int] = {}
    table = np.array([0] + [rests.setdefault(w[i:i + window], len(rests)) for w in number for i in range(len(w))])
    width = np.array([0, *map(len, number)], dtype=np.int64)
    first = np.cumsum(width) - width + 1
    symbol = np.array(symbols, dtype=np.int64)
    place = np.repeat(np.arange(len(symbol)), width[symbol])  # the phrase of each byte
    inside = np.arange(len(place)) - (np.cumsum(width[symbol]) - width[symbol])[place]
    sizes = np.array([len(c) for c in contents], dtype=np.int64)
    n = sizes - window + 1
    content = np.repeat(np.arange(len(contents)), n)
    offset = np.arange(len(content)) - np.repeat(np.cumsum(n) - n, n)
    start = np.repeat(np.cumsum(sizes) - sizes, n) + offset
    rest = table[first[symbol[place[start]]] + inside[start]]
    whole = width[symbol[place[start]]] - inside[start] >= window
    order = np.lexsort((np.where(whole, 0, rank[np.minimum(place[start] + 1, len(rank) - 1)]), rest))
    start = start[order]
    view = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(contents), dtype=np.uint8), window)
    new = np.ones(len(start), dtype=bool)
    for i in range(1, len(start), 100_000):
        rows = view[start[i - 1:i + 100_000]]
        new[i:i + 100_000] = (rows[1:] != rows[:-1]).any(axis=1)
    classes = np.empty(len(start), dtype=np.int64)
    classes[order] = np.cumsum(new) - 1
    return classes


def later_strings(anchors: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, contents: list[bytes],
                  window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The byte spans in windows that start earlier too: region, start and end.

    Earlier means a smaller doc_id, or the same doc_id and a smaller start.
    Regions of equal content count as one, and only anchors with different
    contents need sorting: within one region no two windows are equal.
    """
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(c, len(number)) for c in contents])
    distinct = list(number)
    _, of, times = np.unique(anchors[np.unique(which, return_index=True)[1]], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(times[of] > 1)
    n = np.array([len(c) for c in distinct]) - window + 1
    content = np.repeat(np.arange(len(distinct)), n)
    offset = np.arange(len(content)) - np.repeat(np.cumsum(n) - n, n)
    classes = np.arange(len(content))
    if len(mixed):
        at = np.flatnonzero((times[of] > 1)[content])
        classes[at] = len(content) + equal_windows([distinct[i] for i in mixed], window)
        classes = np.unique(classes, return_inverse=True)[1]
    order = np.lexsort((starts, doc_ids, which))
    earliest = order[np.searchsorted(which[order], np.arange(len(number)))]
    doc, place = doc_ids[earliest][content], starts[earliest][content] + offset
    order = np.lexsort((place, doc, classes))
    lead = order[np.searchsorted(classes[order], np.arange(classes.max() + 1))]
    lead_doc, lead_place = doc[lead][classes], place[lead][classes]

    count = n[which]
    region = np.repeat(np.arange(len(which)), count)
    at = np.arange(len(region)) + np.repeat((np.cumsum(n) - n)[which] - np.cumsum(count) + count, count)
    own, lead = doc_ids[region], lead_doc[at]
    later = (lead < own) | ((lead == own) & (lead_place[at] < starts[region] + offset[at]))
    first = np.diff(region, prepend=-1) > 0
    begin = later & (first | ~np.roll(later, 1))
    end = later & (np.roll(first, -1) | ~np.roll(later, -1))
    return region[begin], offset[at[begin]], offset[at[end]] + window


def remove_earlier_strings(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) for each row.

    A byte goes if it lies in ``window`` neighbouring bytes that also start
    earlier: in a text of smaller doc_id, or further up in the same text. The
    first occurrence stays. ``n_spans`` counts the runs of removed bytes. Null and
    empty texts have nothing to remove. A null doc_id comes before all others;
    rows that share a doc_id never remove each other as wholes.
    """
    rows = keyed(docs)
    spans = recurring_spans(
        rows, window, min(ANCHOR_BYTES, window),
        lambda texts: [np.frombuffer(t, dtype=np.uint8).astype(np.uint64) for t in texts],
        lambda text, parts: [text[a:b] for a, b in parts],
        lambda anchors, doc_ids, starts, contents: later_strings(anchors, doc_ids, starts, contents, window),
        first_stays=True)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            out = []
            for text, found in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                gone = covered(found, len(text)) if found else np.zeros(len(text), dtype=bool)
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes() if found else text
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((len(text), len(text) - len(kept), runs, kept))
            n, removed, runs, kept = zip(*out)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (n, removed, runs)),
                                              pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (rows.join(spans, ["key", "size"], "left").select("doc_id", "text", "spans")
            .mapInArrow(apply, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def run_remove_earlier_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes removed from every document, and a digest of those kept."""
    return remove_earlier_strings(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
