"""Token counts of a document's sections from one encoding of the whole document.

Encoding sections on their own would give other tokens at their borders. Here
the whole text is encoded once. Each token's character span follows from its
bytes, and the spans are joined to the spans of the sections.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.byte_bpe import RANKS_FILE, SPLIT, read_ranks
from quarry.llm.rows import id_and_text, read_table, steps



def paragraphs(text: str) -> list[int]:
    """Where sections start when each line, with its line end, is one."""
    starts, at = [0], text.find("\n")
    while 0 <= at < len(text) - 1:
        starts.append(at + 1)
        at = text.find("\n", at + 1)
    return starts


@lru_cache(maxsize=1)
def _tokenizer(ranks_items: tuple) -> tuple[tiktoken.Encoding, np.ndarray]:
    ranks = dict(ranks_items)
    sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    sizes[list(ranks.values())] = [len(t) for t in ranks]
    return tiktoken.Encoding("sections", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def section_counts(text: str, starts: list[int], encoding: tiktoken.Encoding, sizes: np.ndarray) -> np.ndarray:
    """Tokens of each section; a token counts where its first byte lies.

    ``starts`` are the sections' first characters in ascending order, from 0.
    """
    ends = np.cumsum(sizes[encoding.encode_to_numpy(text, disallowed_special=())])
    if not len(ends):
        return np.zeros(len(starts), dtype=np.int64)
    first = np.concatenate([[0], ends[:-1]])
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    characters = np.flatnonzero(data & 0xC0 != 0x80)
    return np.diff(np.searchsorted(first, characters[starts]), append=len(first))


def section_token_counts(docs: DataFrame, ranks_path: str,
                         sections: Callable[[str], list[int]] = paragraphs) -> DataFrame:
    """One row for each section: ``doc_id``, ``section``, ``start``, ``length``, ``n_tokens``.

    ``start`` and ``length`` are in characters. A token that crosses a border
    counts in the section that holds its first byte, so the sections of a
    document add up to the tokens of its whole text. A null or empty text has
    one empty section. Repeated rows give their sections again.
    """
    items = tuple(read_ranks(ranks_path).items())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _tokenizer(items)
        for batch in steps(batches):
            ids, numbers, starts, lengths, counts = [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                at = sections(text)
                ids += [doc_id] * len(at)
                numbers += range(len(at))
                starts += at
                lengths += [b - a for a, b in zip(at, [*at[1:], len(text)])]
                counts.append(section_counts(text, at, encoding, sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(np.concatenate(counts).astype(np.int64))],
                ["doc_id", "section", "start", "length", "n_tokens"])

    return id_and_text(docs).mapInArrow(
        count, "doc_id long, section int, start long, length long, n_tokens long")


def run_section_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every line of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return section_token_counts(read_table(spark, base_dir, "documents"), os.path.join(folder, RANKS_FILE))
