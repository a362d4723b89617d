"""Near-duplicate embeddings by quantised tile products.

Vectors of one label are compared tile by tile. Products of 8-bit copies give
each cosine up to a proven error; only pairs that could reach the threshold are
computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, stars
from quarry.llm.rows import kept, read_table, tiled

MIN_COSINE = 0.98
#: Vectors in a tile; a task holds two tiles and one block of their products.
TILE_ROWS = 2048


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit copies of unit vectors, their scales, and the lengths of their errors."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - small * scale[:, None], axis=1)
    return small, scale, error


def linked_pairs(x: np.ndarray, y: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) with cosine(x[i], y[j]) >= ``min_cosine`` for unit rows.

    With x = a + e and y = b + f, x.y differs from a.b by e.y + a.f, which is at
    most |e| + (1 + |e|) |f|; this bound is added to each quantised product.
    """
    (a, s, e), (b, t, f) = quantised(x), quantised(y)
    exact = np.float32 if x.shape[1] * 127 * 127 < 1 << 24 else np.float64
    product = (a.astype(exact) @ b.astype(exact).T).astype(np.float64) * s[:, None] * t[None, :]
    bound = e[:, None] + (1 + e[:, None]) * f[None, :]
    i, j = np.nonzero(product + bound >= min_cosine - 1e-9)
    sure = np.einsum("ij,ij->i", x[i], y[j]) >= min_cosine
    return i[sure], j[sure]


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Rows link when their labels are equal and not null and their cosine is at
    least ``min_cosine``. Vectors that are null, empty, zero, of another length,
    or hold null or non-finite parts link with nothing. Equal vectors are
    compared once and counted as often as they occur, so a large group of copies
    costs no more than one vector; repeated rows are vectors of their own.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda v: v != 0), F.lit(False))
    keyed = kept(rows.select("vec_id", F.when(usable, F.struct("label", "embedding")).alias("v"))
                 .withColumn("node", F.xxhash64("v.label", "v.embedding")))
    distinct = kept(keyed.where("v is not null").groupBy("node")
                    .agg(F.first("v").alias("v"), F.count("*").alias("copies"), F.min("vec_id").alias("first"))
                    .select("node", "copies", "first", "v.label", "v.embedding", F.size("v.embedding").alias("dims")))

    def compare(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.array(pdf["embedding"].tolist(), dtype=np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        node, copies, tile = (pdf[c].to_numpy() for c in ("node", "copies", "tile"))
        low, high = np.flatnonzero(tile == key[2]), np.flatnonzero(tile == key[3])
        i, j = linked_pairs(x[low], x[high], min_cosine)
        i, j = low[i], high[j]
        if key[2] == key[3]:
            i, j = i[i < j], j[i < j]
        links = np.zeros(len(pdf), dtype=np.int64)
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        nodes, roots = stars(node[i], node[j])
        some = np.flatnonzero(links)
        by_node = dict(zip(node[some], links[some]))
        return pd.DataFrame({"a": nodes, "b": roots, "links": [by_node[n] for n in nodes]})

    found = kept(tiled(distinct, ["label", "dims"], "node", TILE_ROWS)
                 .groupBy("label", "dims", "lo", "hi").applyInPandas(compare, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("a", "b"))
    placed = kept(distinct.select("node", "copies", "first").join(links, "node", "left").join(roots, "node", "left")
                  .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "first",
                          F.coalesce("root", "node").alias("root")))
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    each = placed.join(lowest, "root").select("node", "n_links", "component_id")
    single = keyed.where("v is null").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                             F.col("vec_id").alias("component_id"))
    return (keyed.where("v is not null").join(each, "node").select("vec_id", "n_links", "component_id")
            .union(single).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def run_near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))
