"""Finding the parts of texts that may occur elsewhere too.

A window is a fixed number of neighbouring symbols (words or bytes). Every window
names its anchor: its short run of symbols with the smallest hash. Equal windows
name equal anchors at the same place, so a window can only recur where its
anchor recurs. Neighbouring windows with one anchor form a region. Only regions
whose anchor recurs are cut out and brought together with those of the same
anchor; the rest of the corpus is shuffled as a few numbers, not as text.

A passage that very many documents share would bring all its regions to one task.
So each task sends on only the first few copies that it meets: they are enough to
show what the others are. Regions at the edge of such a passage also hold words of
their own text, so they all differ. Where an anchor has very many regions, they
are therefore taken apart, and each window is compared by its digest alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.rows import id_and_text, kept, steps, text_bytes

#: Regions that one call to a shard function gets, about; an anchor with more is taken apart into windows.
SHARD_ROWS = 40_000
#: Anchors or contents that a task remembers before it starts anew.
MEMORY_ENTRIES = 500_000
#: Stands for a null doc_id, before all others.
NO_ID = -1 << 63
_STEP = np.uint64(0x9E3779B97F4A7C15)


def runs_hash(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` neighbouring symbols."""
    n = len(symbols) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = out * _STEP + symbols[i:i + n]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(32)


def regions(symbols: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last window start of each region of one text."""
    grams = runs_hash(symbols, anchor)
    wide = window - anchor + 1
    if len(grams) < wide:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= wide:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < wide:
        low = np.minimum(low[:size - wide], low[wide - size:])
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return grams[place[first]].view(np.int64), first, np.append(first[1:], len(place)) - 1


def proven(anchors: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows come after two others of their anchor, and the anchors known for that.

    ``common`` holds the anchors that earlier rows of the task made known.
    """
    order = np.argsort(anchors, kind="stable")
    third = np.zeros(len(anchors), dtype=bool)
    third[order[2:]] = anchors[order[2:]] == anchors[order[:-2]]
    found = np.unique(anchors[third])
    return third | np.isin(anchors, common), np.union1d(common, found) if len(common) < MEMORY_ENTRIES else found


class Copies:
    """Digests of contents that a task has sent on, to tell which further copies go as a whole.

    If the first occurrence stays, a copy goes once an earlier one was sent. If all
    occurrences go, two have to be sent, so that each shows that the other recurs.
    """

    def __init__(self, first_stays: bool):
        self.first_stays, self.sent = first_stays, {}

    def goes(self, digest: bytes, place: tuple[int, int]) -> bool:
        before = self.sent.get(digest, ())
        if (before and before[0] < place) if self.first_stays else len(before) == 2:
            return True
        if len(self.sent) >= MEMORY_ENTRIES:
            self.sent, before = {}, ()
        self.sent[digest] = (place,) if self.first_stays else (*before, place)
        return False


def single_windows(numbers: list[np.ndarray], places: list[tuple[int, int]], window: int,
                   copies: Copies) -> Iterator[tuple[int, int, int, bytes | None]]:
    """Region, start, end and digest of each window; runs of windows known to go come as one, without a digest."""
    for region, (symbols, (doc_id, start)) in enumerate(zip(numbers, places)):
        data, width = symbols.tobytes(), symbols.itemsize
        begin, n = None, len(symbols) - window + 1
        for i in range(n):
            digest = xxhash.xxh3_128_digest(data[i * width:(i + window) * width])
            if copies.goes(digest, (doc_id, start + i)):
                begin = i if begin is None else begin
                continue
            if begin is not None:
                yield region, start + begin, start + i - 1 + window, None
                begin = None
            yield region, start + i, start + i + window, digest
        if begin is not None:
            yield region, start + begin, start + n - 1 + window, None


def recurring_windows(digests: pa.Array, doc_ids: np.ndarray, starts: np.ndarray, first_stays: bool) -> np.ndarray:
    """Which of some single windows go, as all that share a digest are here."""
    which = digests.dictionary_encode().indices.to_numpy()
    if not first_stays:
        return np.flatnonzero(np.bincount(which)[which] > 1)
    order = np.lexsort((starts, doc_ids, which))
    lead = order[np.searchsorted(which[order], which)]
    return np.flatnonzero((doc_ids != doc_ids[lead]) | (starts != starts[lead]))


def text_keys(doc_id: Column, text: Column) -> dict[str, Column]:
    """The columns by which results find their text again."""
    return {"key": F.xxhash64(doc_id, text), "size": F.octet_length(text)}


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the text keys."""
    return id_and_text(docs).withColumns(text_keys(F.col("doc_id"), F.col("text")))


def recurring_spans(rows: DataFrame, window: int, anchor: int, symbols: Callable[[list[bytes]], list[np.ndarray]],
                    cut: Callable[[bytes, list[tuple[int, int]]], list[bytes]],
                    shard: Callable[[np.ndarray, np.ndarray, np.ndarray, list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]],
                    first_stays: bool) -> DataFrame:
    """``key``, ``size`` and ``spans`` (array of start, end in symbols) for texts with removed parts.

    ``rows`` come from ``keyed``. ``symbols`` turns texts into numbers, ``cut``
    takes the given symbol ranges out of a text. ``shard`` gets regions as
    arrays of anchor, doc_id and start, and their contents; all regions with one
    anchor are in one call, but for copies that are known to go as a whole. It
    returns spans as arrays of region, start and end in it. Anchors with more than
    ``SHARD_ROWS`` regions never reach it. ``first_stays`` says whether the
    occurrence of smallest doc_id and start is spared.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros(0, dtype=np.int64)
        for batch in steps(batches):
            found = [regions(s, window, anchor) for s in symbols(text_bytes(batch.column(1)))]
            n = [len(f[0]) for f in found]
            take = np.repeat(np.arange(batch.num_rows), n)
            a, b, c = (np.concatenate([f[i] for f in found]) for i in range(3))
            sure, common = proven(a.astype(np.int64), common)
            key = batch.column(2).take(pa.array(take))
            spread = np.where(sure, key.to_numpy().astype(np.int32) | 1, 0).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.astype(np.int64)), pa.array(spread), key, batch.column(3).take(pa.array(take)),
                 pa.array(b.astype(np.int32)), pa.array(c.astype(np.int32))], ["anchor", "spread", "key", "size", "a", "b"])

    # a neighbour under the same anchor shows that it recurs; rows that need no such proof are spread out
    same = Window.partitionBy("anchor", "spread").orderBy("key")
    wanted = kept(rows.mapInArrow(mark, "anchor long, spread int, key long, size int, a int, b int")
              .withColumn("again", (F.col("spread") != 0) | F.lag("a").over(same).isNotNull() | F.lead("a").over(same).isNotNull())
              .where("again").groupBy("key", "size").agg(F.collect_set(F.struct("a", "b", "anchor")).alias("parts")))

    counts = wanted.select(F.explode("parts.anchor").alias("anchor")).groupBy("anchor").count()
    busy = np.array([r.anchor for r in counts.where(F.col("count") > SHARD_ROWS).collect()], dtype=np.int64)
    columns = ["anchor", "doc_id", "key", "size", "a", "b", "content", "single"]

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies, window_copies = Copies(first_stays), Copies(first_stays)
        for batch in steps(batches):
            lists = batch.column(4)
            a, b, anchors = lists.flatten().flatten()
            ends = np.cumsum(lists.value_lengths().to_numpy()).tolist()
            spans = list(zip(a.to_pylist(), (b.to_numpy() + window).tolist()))
            contents = [c for text, i, j in zip(text_bytes(batch.column(1)), [0, *ends], ends) for c in cut(text, spans[i:j])]
            at = pa.array(np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy()))
            doc_id, key, size = (batch.column(i).take(at) for i in (0, 2, 3))
            places = list(zip(doc_id.fill_null(NO_ID).to_pylist(), a.to_pylist()))
            goes = np.array([copies.goes(xxhash.xxh3_128_digest(c), place) for c, place in zip(contents, places)], dtype=bool)
            apart = np.isin(anchors.to_numpy(), busy) & ~goes
            whole = pa.array(goes)
            yield pa.RecordBatch.from_arrays(
                [pc.if_else(whole, key, anchors), doc_id, key, size, a, pa.array([j for _, j in spans], pa.int32()),
                 pc.if_else(whole, pa.scalar(None, pa.binary()), pa.array(contents, pa.binary())),
                 pa.array(np.zeros(len(goes), dtype=bool))], columns).filter(pa.array(~apart))
            apart = np.flatnonzero(apart)
            for some in np.split(apart, range(1000, len(apart), 1000)):
                found = list(single_windows(symbols([contents[i] for i in some]), [places[i] for i in some], window, window_copies))
                if found:
                    region, start, end, digest = zip(*found)
                    at = pa.array(some[list(region)])
                    own = key.take(at)
                    anchor = [k if d is None else int.from_bytes(d[:8], "little", signed=True) for k, d in zip(own.to_pylist(), digest)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor, pa.int64()), doc_id.take(at), own, size.take(at), pa.array(start, pa.int32()),
                         pa.array(end, pa.int32()), pa.array(digest, pa.binary()), pa.array(np.ones(len(at), dtype=bool))], columns)

    parts = (rows.join(wanted, ["key", "size"]).select("doc_id", "text", "key", "size", "parts")
             .mapInArrow(take, "anchor long, doc_id long, key long, size int, a int, b int, content binary, single boolean"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans_in(table: pa.Table, region: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
            at, span = pa.array(region), np.stack([start, end], axis=1).astype(np.int32).ravel()
            return pa.RecordBatch.from_arrays(
                [table.column("key").take(at).combine_chunks(), table.column("size").take(at).combine_chunks(),
                 pa.ListArray.from_arrays(np.arange(0, len(span) + 1, 2, dtype=np.int32), pa.array(span))],
                ["key", "size", "span"])

        def results(table: pa.Table) -> Iterator[pa.RecordBatch]:
            goes = pc.is_null(table.column("content"))
            whole, table = table.filter(goes), table.filter(pc.invert(goes))
            if whole.num_rows:
                yield spans_in(whole, np.arange(whole.num_rows), whole.column("a").to_numpy(), whole.column("b").to_numpy())
            single, table = table.filter(table.column("single")), table.filter(pc.invert(table.column("single"))).combine_chunks()
            if single.num_rows:
                doc_ids, start, end = (single.column(c).cast(pa.int64()).fill_null(NO_ID).to_numpy() for c in ("doc_id", "a", "b"))
                again = recurring_windows(single.column("content").combine_chunks(), doc_ids, start, first_stays)
                yield spans_in(single, again, start[again], end[again])
            if table.num_rows:
                numbers = [table.column(c).cast(pa.int64()).fill_null(NO_ID).to_numpy() for c in ("anchor", "doc_id", "a")]
                region, start, end = shard(*numbers, table.column("content").to_pylist())
                base = numbers[2][region]
                yield spans_in(table, region, start + base, end + base)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SHARD_ROWS:
                table = pa.Table.from_batches(held)
                anchors = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield from results(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
        if held:
            yield from results(pa.Table.from_batches(held))

    spans = (parts.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(compare, "key long, size int, span array<int>"))
    return spans.groupBy("key", "size").agg(F.array_sort(F.collect_set("span")).alias("spans"))


def covered(spans: list[list[int]] | None, n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in the given spans (start, end)."""
    change = np.zeros(n + 1, dtype=np.int64)
    if spans is not None and len(spans):
        start, end = np.array([tuple(s) for s in spans], dtype=np.int64).T
        np.add.at(change, start, 1)
        np.add.at(change, end, -1)
    return np.cumsum(change[:n]) > 0
