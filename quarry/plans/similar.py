"""Tracks that sound alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.nearest import nearest_points
from quarry.operators.windows import top_n_per_group
from quarry.session import shared_root
from quarry.sources.schemas import AUDIO_FEATURES
from quarry.sources.tables import read_table


def similar_tracks(tracks: DataFrame, top: int = 5) -> DataFrame:
    """For each track, the ``top`` others closest to it by six audio features.

    Copies of a track count once; tracks without all six features are left out. The
    distance is Euclidean over the values as stored, and ties go to the smaller id.
    Tracks with equal features share one search: of each such set, no track needs more
    than the first ``top + 1`` as neighbours.
    """
    shared_root(tracks.sparkSession)
    rows = tracks.select("id", *AUDIO_FEATURES).dropna()
    # adding zero makes -0.0 equal to 0.0
    tracks_at = rows.groupBy("id").agg(F.min(F.array(*(F.col(c).cast("double") + 0.0 for c in AUDIO_FEATURES))).alias("point"))
    firsts = tracks_at.groupBy("point").agg(F.min("id").alias("set"))
    placed = tracks_at.join(firsts, "point").select("id", "set", "point").checkpoint()
    members = top_n_per_group(placed, "set", [F.asc("id")], top + 1).select(F.col("set").alias("other_set"), F.col("id").alias("other_id"))
    sets = placed.where("id = set").select("id", "point")
    near = nearest_points(sets, top).select(F.col("id").alias("set"), F.col("other").alias("other_set"), "square") \
        .unionByName(sets.select(F.col("id").alias("set"), F.col("id").alias("other_set"), F.lit(0.0).alias("square")))
    offered = top_n_per_group(near.join(members, "other_set"), "set", [F.asc("square"), F.asc("other_id")], top + 1) \
        .select("set", "other_id", "square")
    ranked = top_n_per_group(placed.select("id", "set").join(offered, "set").where("id <> other_id"), "id",
                             [F.asc("square"), F.asc("other_id")], top)
    return ranked.select("id", "rank", "other_id", F.sqrt("square").alias("distance"))


def run_similar_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five neighbours of every track."""
    return similar_tracks(read_table(spark, base_dir, "tracks"))
