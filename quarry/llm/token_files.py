"""Token ids in packed files that can be read from any position.

Each id takes the fewest bits that hold the vocabulary. A file is a Parquet
table of blocks in ascending doc_id order: the packed ids of some documents,
their doc_ids and token counts, and the position of the block's first token in
its part. Spark's own writer and reader move the blocks, so the files can lie in
any store, and a lost task leaves no half-written file.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.pieces import Remembered
from quarry.llm.rows import id_and_text, read_table, steps, text_bytes, worker_memory
from quarry.session import run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: A point or comma after a letter (a to z, or ß to ÿ) at the end of a word, which tokenizers set apart anyway.
WORD_END = re.compile(rb"([.,])(?:(?<=[a-z].)|(?<=\xc3[\x9f-\xb6\xb8-\xbf].))(?=[ \t-\r])")
#: Byte-level tokenizers show bytes that do not print as the characters from 256 on.
BYTE_CHARACTERS = dict(zip((b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173), range(256, 512)))
PROBES = ["a", "the", "tokenizer", "größe", "año", "çà", "été", "слово", "日本語"]
BLOCK_SCHEMA = "part int, start long, bits int, doc_ids array<long>, counts array<int>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a stream of ``bits`` bits each, lowest bit first."""
    if not len(ids):
        return b""
    raw = np.unpackbits(np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4),
                        axis=1, count=bits, bitorder="little")
    return np.packbits(raw, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop``; reads only the bytes they touch."""
    first = start * bits // 8
    data = np.frombuffer(packed, dtype=np.uint8)[first:-(-stop * bits // 8)]
    skip = start * bits - first * 8
    raw = np.unpackbits(data, bitorder="little")[skip:skip + (stop - start) * bits].reshape(-1, bits)
    return np.packbits(raw, axis=1, bitorder="little").astype(np.uint32) @ \
        (1 << 8 * np.arange(-(-bits // 8), dtype=np.uint32))


def is_plain(word: str) -> bool:
    """Whether a word is letters alone, in the form that tokenizers bring texts into."""
    return word.isalpha() and (word.isascii() or word == normalize("NFC", word).lower())


def _encoder(definition: str) -> Remembered:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    model = tokenizer.model

    def whole(words: list[str]) -> Iterator[bytes]:
        for i in range(0, len(words), 10_000):
            for one in tokenizer.encode_batch_fast(words[i:i + 10_000], add_special_tokens=False):
                yield np.array(one.ids, dtype="<u4").tobytes()

    def alone(word: str) -> bytes:
        return array("I", [t.id for t in model.tokenize(word.encode().decode("latin-1").translate(BYTE_CHARACTERS))]).tobytes()

    # a plain word needs no normalising or splitting, if this tokenizer treats words so
    direct = [alone(w) for w in PROBES] == list(whole(PROBES))

    def encode(words: list[bytes]) -> Iterator[bytes]:
        texts = [w.decode() for w in words]
        plain = [direct and is_plain(t) for t in texts]
        others = whole([t for t, p in zip(texts, plain) if not p])
        return (alone(t) if p else next(others) for t, p in zip(texts, plain))

    return Remembered(encode)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every text, add ``end_id``, and write packed blocks below ``path``.

    Rows are written in ascending doc_id order, null ids first; rows of one id
    are ordered by their text. Null texts count as empty. ``tokenizer_path`` is
    read on the driver; the file is a few MB. Its tokenizer must give the same ids
    for any white space between words and for either case of A to Z, so that each
    word is encoded once.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    if tokenizer.encode("\n Two  WORDS, ").ids != tokenizer.encode("two words ,").ids:
        raise ValueError(f"ids of {tokenizer_path} depend on case or white space")
    highest = max(tokenizer.get_vocab_size() - 1, end_id)
    bits, end = highest.bit_length(), np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = worker_memory(("token_files", definition), lambda: _encoder(definition)), TaskContext.get().partitionId(), 0
        for batch in steps(batches):
            ids = [x + end for x in encode.join([WORD_END.sub(rb" \1", x.lower()).split() for x in text_bytes(batch.column(1))])]
            counts = [len(x) // 4 for x in ids]
            yield pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "bits": bits, "doc_ids": batch.column(0).to_pylist(),
                "counts": counts, "packed": pack(np.frombuffer(b"".join(ids), dtype="<u4"), bits)}], schema=schema)
            start += sum(counts)

    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("bits", pa.int32()),
                        ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("packed", pa.binary())])
    (id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, column: str, of: Callable[[np.ndarray], object]) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``of(ids)`` for each written document.

    ``start`` counts the ids of all documents before it. ``column`` names and
    types the last column, for example ``"ids array<long>"``.
    """
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x))) \
        .orderBy("part").collect()  # one row for each file
    before = dict(zip([p[0] for p in parts], accumulate([p[1] for p in parts], initial=0)))
    kind = spark.createDataFrame([], column).schema.fields[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                counts = np.array(block["counts"], dtype=np.int64)
                ends = np.cumsum(counts)
                ids = unpack(block["packed"], block["bits"], 0, int(ends[-1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(before[block["part"]] + block["start"] + ends - counts), pa.array(counts),
                    pa.array([of(ids[b - n:b]) for b, n in zip(ends.tolist(), counts.tolist())])],
                    ["doc_id", "start", "n_tokens", kind.name])

    return blocks.mapInArrow(read, f"doc_id long, start long, n_tokens long, {column}")


def run_token_files(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' ids to packed files; position and checksum of each as read back."""
    path = run_folder(spark, "token_files")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(read_table(spark, base_dir, "documents"), path, os.path.join(folder, TOKENIZER_FILE))
    return read_token_files(spark, path, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
