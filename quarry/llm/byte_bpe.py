"""Byte-level BPE encoding and decoding as recursive queries.

Texts are split into words by the tokenizer's pattern. The distinct words of a
step become rows (word, position, token) in DuckDB, inside the Spark task. A
recursive query joins neighbouring tokens to the merge table and contracts, in
every word, the leftmost pair of lowest rank, until no pair is left. Long words go
through the same query in overlapping windows. Ids are decoded by an ordered
aggregation of their bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.pieces import PIECE, WHITE, Remembered
from quarry.llm.rows import forget, id_and_text, read_table, steps, worker_memory

#: How the vocabulary's texts are split into words before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
RANKS_FILE = "byte_bpe_50k.tiktoken"

#: Rows of ``parts`` (word, pos, id) are contracted until no pair is in ``merges``:
#: in each round every word contracts its leftmost pair of lowest rank. ``next`` is where
#: the following token starts; ``rank`` holds a merged id and a place, ``ends`` two places.
ENCODE_SQL = """
WITH RECURSIVE step(word, pos, next, id, live) AS (
  SELECT word, pos, pos + 1, id, true FROM parts
  UNION ALL
  (WITH pair AS (
     SELECT l.word, (m.merged::BIGINT << 32) | l.pos AS rank, (l.next << 32) | r.next AS ends
     FROM step l JOIN step r ON r.pos = l.next AND r.word = l.word
     JOIN merges m ON m.a = l.id AND m.b = r.id
     WHERE l.live),
   best AS (SELECT word, min(rank) AS rank, arg_min(ends, rank) AS ends FROM pair GROUP BY word)
   SELECT s.word, s.pos, CASE WHEN b.rank & 4294967295 = s.pos THEN b.ends & 4294967295 ELSE s.next END,
          CASE WHEN b.rank & 4294967295 = s.pos THEN b.rank >> 32 ELSE s.id END::UINTEGER, b.word IS NOT NULL
   FROM step s LEFT JOIN best b ON s.word = b.word
   WHERE s.live AND (b.ends IS NULL OR b.ends >> 32 <> s.pos))
)
SELECT word, id FROM step WHERE NOT live ORDER BY word, pos
"""

#: Longer words are encoded in windows of this many bytes, each starting half a window
#: after the last; a multiple of the usual token lengths keeps runs of one character in step.
WINDOW_BYTES = 96
#: Text bytes whose tokens are rows of one query.
ENCODE_BYTES = 1 << 20

DECODE_SQL = """
SELECT doc, string_agg(bytes, '' ORDER BY pos) AS text
FROM ids JOIN vocabulary USING (id) GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def windows(word: bytes, size: int) -> list[bytes]:
    """The word itself, or if it is longer than ``size``, windows that overlap by half."""
    return [word[i:i + size] for i in range(0, max(len(word) - size // 2, 1), size // 2)]


class Codec:
    """The queries over one vocabulary, on a database in this worker's memory."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(SPLIT)
        self.single = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.uint32)
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        a, b, merged = np.array(merges, dtype=np.uint32).reshape(-1, 3).T
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.db.register("m", pa.table({"a": a, "b": b, "merged": merged}))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM m")
        # each byte as the character of the same number, so that any bytes are text
        self.db.register("v", pa.table({"id": pa.array(list(ranks.values()), pa.uint32()),
                                        "bytes": [t.decode("latin-1") for t in ranks]}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM v")
        self.words = Remembered(self.encode_words)
        self.pieces = Remembered(lambda new: self.words.join([self.split.findall(x) for x in new]))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        raw = [w.encode() for w in words]
        out = [b""] * len(raw)
        left, window = range(len(raw)), WINDOW_BYTES
        while left:
            parts = [windows(raw[i], window) for i in left]
            distinct = list(dict.fromkeys(part for own in parts for part in own))
            found = dict(zip(distinct, self._contract(distinct)))
            joined = [self._join([found[part] for part in own], window // 2) for own in parts]
            for i, ids in zip(left, joined):
                out[i] = ids
            left, window = [i for i, ids in zip(left, joined) if ids is None], 2 * window
        return out

    def _join(self, found: list[bytes], stride: int) -> bytes | None:
        """One sequence from the ids of overlapping windows; None if two do not agree anywhere.

        Ids are the encoding of a word exactly if each two neighbours are the encoding of
        their own bytes. So one window may go over into the next at any two neighbouring
        tokens that stand at the same place in both.
        """
        if len(found) == 1:
            return found[0]
        ids, starts = np.empty(0, dtype=np.uint32), np.empty(0, dtype=np.int64)
        done = []
        for k, part in enumerate(found):
            new = np.frombuffer(part, dtype="<u4")
            begin = k * stride + np.cumsum(self.sizes[new]) - self.sizes[new]
            if k:
                known = {pair: i for i, pair in enumerate(zip(starts.tolist(), ids.tolist(), ids[1:].tolist()))}
                pairs = zip(begin.tolist(), new.tolist(), new[1:].tolist())
                i, j = next(((known[pair], j) for j, pair in enumerate(pairs) if pair in known), (None, None))
                if i is None:
                    return None
                done.append(ids[:i + 1])
                new, begin = new[j + 1:], begin[j + 1:]
            ids, starts = new, begin
        return np.concatenate([*done, ids]).astype("<u4").tobytes()

    def _contract(self, raw: list[bytes]) -> list[bytes]:
        """The ids of each of ``raw``, a bounded number of them in a query."""
        return [ids for i in range(0, len(raw), 100_000) for ids in self._contract_some(raw[i:i + 100_000])]

    def _contract_some(self, raw: list[bytes]) -> list[bytes]:
        ids = self.single[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        word = np.repeat(np.arange(len(raw), dtype=np.uint32), [len(w) for w in raw])
        self.db.register("parts", pa.table({"word": word, "pos": np.arange(len(ids)), "id": ids}))
        got = self.db.execute(ENCODE_SQL).fetchnumpy()
        ends = (4 * np.cumsum(np.bincount(got["word"], minlength=len(raw)))).tolist()
        data = np.ascontiguousarray(got["id"], dtype="<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        return self.pieces.join([PIECE.findall(x) for x in texts])

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        lengths = [len(x) // 4 for x in encoded]
        ids = np.frombuffer(b"".join(encoded), dtype="<u4")
        self.db.register("ids", pa.table({"doc": np.repeat(np.arange(len(encoded), dtype=np.uint32), lengths),
                                          "pos": np.arange(len(ids), dtype=np.uint32), "id": ids}))
        out = [b""] * len(encoded)
        for doc, text in self.db.execute(DECODE_SQL).fetchall():
            out[doc] = text.encode("latin-1")
        return out


def codec(lines: bytes) -> Codec:
    """The codec of a worker, kept for its later tasks."""
    return worker_memory(("byte_bpe", lines), lambda: Codec(
        {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}))


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` (binary) for each row.

    Null texts count as empty and give no ids. Repeated rows keep a row each.
    ``ranks_path`` is read on the driver only; the file is a few MB.
    """
    return _encoded(docs, ranks_path, "doc_id long, ids array<int>, decoded binary",
                    lambda ids, text: [pa.ListArray.from_arrays(
                        np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32),
                        pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))), pa.array(text, pa.binary())], done=forget)


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the SHA-256 of the ids and of the decoded bytes."""
    digest = lambda parts: pa.array([hashlib.sha256(x).hexdigest() for x in parts])
    return _encoded(docs, ranks_path, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                    lambda ids, text: [pa.array([len(x) // 4 for x in ids], pa.int64()), digest(ids), digest(text)])


def _encoded(docs: DataFrame, ranks_path: str, schema: str, columns, done=lambda: None) -> DataFrame:
    with open(ranks_path, "rb") as f:
        lines = f.read()
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(lines)
        for batch in steps(batches, ENCODE_BYTES):
            ids = own.encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns(ids, own.decode(ids))], names)
        del own
        done()

    return id_and_text(docs).mapInArrow(run, schema)


def run_byte_bpe(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(read_table(spark, base_dir, "documents"), os.path.join(folder, RANKS_FILE))
