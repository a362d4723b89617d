"""Music charts: track preparation, yearly top-100 charts, streaks, features.

Tracks carry a release date text and an artist list literal. Preparation
derives ``release_year`` and ``array_artist``; charts keep each year's top
tracks and explode them to one row per credited artist; feature reports
average audio features per year over distinct track-artist rows.

Per-year windows filter on ``row_number``/``rank`` directly, so Spark limits
each year to its top rows inside every task before the shuffle; a year with
millions of tracks sends at most ``n`` rows per task to the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.functions import artist_list, longest_run, release_year
from quarry.functions.numeric import exact_mean, exact_ratio
from quarry.operators.reshape import explode_list, unpivot_measures
from quarry.operators.windows import consecutive_runs, gap_to_previous, running_group_id
from quarry.operators.windows import top_n_per_group
from quarry.session import run_folder
from quarry.sources.schemas import AUDIO_FEATURES, TRACKS
from quarry.sources.tables import read_table

TRACK_COLUMNS = [f.name for f in TRACKS.fields]
TRACK_ARTIST_COLUMNS = (["name", "popularity"] + AUDIO_FEATURES
                        + ["release_year", "artists", "name_artist"])


def prepare_tracks(raw: DataFrame) -> DataFrame:
    """Raw tracks plus ``release_year`` and the parsed ``array_artist``."""
    return raw.select(*TRACK_COLUMNS,
                      release_year("release_date").alias("release_year"),
                      artist_list("artists").alias("array_artist"))


def track_artists(prepared: DataFrame) -> DataFrame:
    """One row per track and credited artist (``name_artist``).

    Repeated tracks and repeated names each give rows; a null list gives none.
    """
    exploded = explode_list(prepared, "array_artist", "name_artist")
    return exploded.select(*TRACK_ARTIST_COLUMNS)


def distinct_track_artists(prepared: DataFrame) -> DataFrame:
    """Track-artist rows made distinct over their eleven columns."""
    return track_artists(prepared).distinct()


def chart_tracks(prepared: DataFrame, n: int = 100) -> DataFrame:
    """The top ``n`` distinct tracks of each release year.

    Order: popularity descending (nulls last), then name and the artist
    literal ascending (nulls first). A null year is a group of its own.
    """
    order = [F.col("popularity").desc_nulls_last(), F.col("name").asc_nulls_first(),
             F.col("artists").asc_nulls_first()]
    return top_n_per_group(prepared.distinct(), ["release_year"], order, n, "_pos").drop("_pos")


def yearly_chart(prepared: DataFrame, n: int = 100) -> DataFrame:
    """Chart rows: one per charting track and credited artist."""
    chart = explode_list(chart_tracks(prepared, n), "array_artist", "name_artist", keep_array=True)
    return chart.select("release_year", "array_artist", "name_artist")


def artist_chart_entries(chart: DataFrame) -> DataFrame:
    """Chart rows per artist, most first."""
    return (chart.groupBy("name_artist").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("name_artist").asc_nulls_first()))


def artist_chart_entries_with_ties(artist_rows: DataFrame, n: int = 100) -> DataFrame:
    """Chart entries per artist when each year's top ``n`` keeps ties.

    Places are counted over track-artist rows with positive popularity, so a
    duet takes two. A row is in if fewer than ``n`` rows of its year are more
    popular. Rows are counted per year and popularity first, so each year's
    least popularity follows from a few counts and ties never meet in one task.
    """
    rows = artist_rows.where(F.col("popularity") > 0)
    above = Window.partitionBy("release_year").orderBy(F.col("popularity").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    least = (rows.groupBy("release_year", "popularity").count()
             .withColumn("above", F.coalesce(F.sum("count").over(above), F.lit(0))).where(F.col("above") < n)
             .groupBy(F.col("release_year").alias("year")).agg(F.min("popularity").alias("least")))
    # one row per year, so at most 10,001
    charting = rows.join(F.broadcast(least), F.col("release_year").eqNullSafe(F.col("year"))
                         & (F.col("popularity") >= F.col("least")), "left_semi")
    return charting.groupBy("name_artist").agg(F.count(F.lit(1)).alias("count"))


def artist_chart_years(chart: DataFrame) -> DataFrame:
    """Distinct charting years per artist; a null year counts as one value."""
    return (chart.groupBy("name_artist")
            .agg((F.countDistinct("release_year")
                  + F.max(F.col("release_year").isNull().cast("bigint"))).alias("count")))


def _artist_years(chart: DataFrame) -> DataFrame:
    """Distinct (artist, year) pairs with a known year."""
    return (chart.select("name_artist", "release_year")
            .where(F.col("release_year").isNotNull()).distinct())


def artist_chart_runs(chart: DataFrame) -> DataFrame:
    """Every maximal run of consecutive charting years per artist."""
    runs = consecutive_runs(chart, ["name_artist"], "release_year")
    return runs.select("name_artist", F.col("start").alias("start_year"),
                       F.col("end").alias("end_year"), F.col("length").cast("int").alias("years"))


def artist_longest_streak(chart: DataFrame) -> DataFrame:
    """Longest run of consecutive charting years per artist (gaps and islands)."""
    runs = consecutive_runs(chart, ["name_artist"], "release_year")
    return runs.groupBy("name_artist").agg(F.max("length").cast("bigint").alias("cnt"))


def artist_longest_streak_array(chart: DataFrame) -> DataFrame:
    """Longest streak from each artist's collected year list.

    An artist's distinct years are bounded by the calendar (a few hundred at
    most), so the per-artist list stays small however many tracks chart.
    """
    years = _artist_years(chart).groupBy("name_artist").agg(F.collect_list("release_year").alias("y"))
    return years.select("name_artist", longest_run("y").alias("cnt"))


def artist_longest_streak_lag(chart: DataFrame) -> DataFrame:
    """Longest streak from the gap to the previous year and a running run id."""
    gaps = gap_to_previous(_artist_years(chart), ["name_artist"], "release_year")
    is_break = F.col("prev").isNull() | (F.col("gap") != 1)
    grouped = running_group_id(gaps, ["name_artist"], "release_year", is_break, "run_id")
    sizes = grouped.groupBy("name_artist", "run_id").agg(F.count(F.lit(1)).alias("len"))
    return sizes.groupBy("name_artist").agg(F.max("len").alias("cnt"))


def artist_year_gaps(chart: DataFrame) -> DataFrame:
    """Per artist and charting year, the previous charting year and the gap."""
    gaps = gap_to_previous(_artist_years(chart), ["name_artist"], "release_year", "prev_year", "gap")
    return gaps.select("name_artist", "release_year", "prev_year", F.col("gap").cast("int"))


def artist_chart_year_lists(chart: DataFrame) -> DataFrame:
    """Sorted distinct charting years per artist (empty if all are null)."""
    return (chart.groupBy("name_artist")
            .agg(F.array_sort(F.collect_set("release_year")).alias("years")))


def yearly_feature_means(rows: DataFrame) -> DataFrame:
    """Mean of each audio feature per release year, rounded half up to 2 decimals.

    Means are exact decimal quotients, so a mean on a rounding midpoint
    rounds the same way however the rows were split over tasks.
    """
    return (rows.groupBy("release_year")
            .agg(*[exact_mean(f, 2).alias(f"{f}_mean") for f in AUDIO_FEATURES]))


def normalized_features(rows: DataFrame) -> DataFrame:
    """Rows with a known year, their year's rounded means and feature ratios.

    The means table has one row per year, and a year is four digits, so it
    has at most 10,000 rows whatever the input size; it is broadcast.
    ``norm_<f>_mean`` is the feature divided by the rounded mean, rounded to
    2 decimals, null for a zero or missing mean.
    """
    known = rows.where(F.col("release_year").isNotNull())
    means = yearly_feature_means(known)
    joined = known.join(F.broadcast(means), "release_year")
    norms = [exact_ratio(f, f"{f}_mean", 2).alias(f"norm_{f}_mean") for f in AUDIO_FEATURES]
    return joined.select(*TRACK_ARTIST_COLUMNS, *[f"{f}_mean" for f in AUDIO_FEATURES], *norms)


def top_artists_per_feature(rows: DataFrame, n: int = 3) -> DataFrame:
    """For each normalised feature, the ``n`` artists with the highest mean.

    All six features are unpivoted and ranked in one job rather than six. Means
    are exact decimals, so equal means are ties whatever the order of the rows.
    """
    normed = normalized_features(rows)
    long = unpivot_measures(normed, ["name_artist"], [f"norm_{f}_mean" for f in AUDIO_FEATURES],
                            "characteristic", "norm")
    means = (long.groupBy("characteristic", "name_artist").agg(F.try_divide(
        F.sum(F.col("norm").cast("decimal(18,10)")), F.count("norm").cast("decimal(20,0)")).alias("val"))
             .where(F.col("val").isNotNull()))
    ranked = top_n_per_group(means, ["characteristic"],
                             [F.col("val").desc(), F.col("name_artist").asc()], n)
    return ranked.select("characteristic", "rank", "name_artist", F.col("val").cast("double").alias("val"))


def track_features_long(rows: DataFrame) -> DataFrame:
    """One row per track-artist row and audio feature, nulls kept."""
    long = unpivot_measures(rows, ["name", "name_artist", "release_year"], AUDIO_FEATURES,
                            "characteristic", "val")
    return long.select("name", "name_artist", "release_year", "characteristic", "val")


def yearly_track_stats(prepared: DataFrame) -> DataFrame:
    """Per release year: tracks, distinct artists, mean popularity, explicit share.

    One aggregation over the exploded artist list: track-level measures read
    only each track's first element row, artist counts read every row.
    """
    tracks = prepared.distinct()
    exploded = tracks.select("*", F.posexplode_outer("array_artist").alias("_pos", "_artist"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return (exploded.groupBy("release_year")
            .agg(F.count_if(first).alias("tracks"),
                 F.countDistinct(F.when(F.col("_artist") != "", F.col("_artist"))).alias("artists"),
                 F.avg(F.when(first, F.col("popularity"))).alias("mean_popularity"),
                 F.avg(F.when(first, F.col("explicit"))).alias("explicit_share")))


# --- jobs over stored tables ------------------------------------------------

def load_prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared tracks of the stored ``tracks`` table."""
    return prepare_tracks(read_table(spark, base_dir, "tracks"))


def load_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart rows of the stored ``tracks`` table."""
    return yearly_chart(load_prepared(spark, base_dir))


def load_track_artist_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct track-artist rows of the stored ``tracks`` table."""
    return distinct_track_artists(load_prepared(spark, base_dir))


def run_prepare_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write prepared tracks to a fresh table and read it back."""
    path = run_folder(spark, "prepare_tracks") + "/tracks_prepared"
    load_prepared(spark, base_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_track_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the exploded track-artist table and read it back."""
    path = run_folder(spark, "track_artists") + "/track_artists"
    track_artists(load_prepared(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_yearly_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly top-100 chart rows."""
    return load_chart(spark, base_dir)


def run_artist_chart_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart entries per artist."""
    return artist_chart_entries(load_chart(spark, base_dir))


def run_artist_chart_entries_with_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart entries per artist with ties kept."""
    return artist_chart_entries_with_ties(track_artists(load_prepared(spark, base_dir)))


def run_artist_chart_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct charting years per artist."""
    return artist_chart_years(load_chart(spark, base_dir))


def run_artist_longest_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest charting streak per artist (gaps and islands)."""
    return artist_longest_streak(load_chart(spark, base_dir))


def run_artist_longest_streak_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest charting streak per artist (year lists)."""
    return artist_longest_streak_array(load_chart(spark, base_dir))


def run_artist_longest_streak_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest charting streak per artist (previous-year gaps)."""
    return artist_longest_streak_lag(load_chart(spark, base_dir))


def run_artist_chart_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every charting run per artist."""
    return artist_chart_runs(load_chart(spark, base_dir))


def run_artist_year_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap to the previous charting year per artist and year."""
    return artist_year_gaps(load_chart(spark, base_dir))


def run_artist_chart_year_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted charting years per artist."""
    return artist_chart_year_lists(load_chart(spark, base_dir))


def run_yearly_feature_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly rounded feature means."""
    return yearly_feature_means(load_track_artist_rows(spark, base_dir))


def run_normalized_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track-artist rows with their normalised features."""
    return normalized_features(load_track_artist_rows(spark, base_dir))


def run_top_artists_per_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three artists per normalised feature."""
    return top_artists_per_feature(load_track_artist_rows(spark, base_dir))


def run_track_features_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track-artist rows reshaped to one row per feature."""
    return track_features_long(load_track_artist_rows(spark, base_dir))


def run_yearly_track_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-year track statistics."""
    return yearly_track_stats(load_prepared(spark, base_dir))


# --- DuckDB statements of the same results, over a view ``tracks`` -----------

PREPARED_TRACKS_SQL = """
SELECT *,
  CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}')
       THEN CAST(substr(release_date, 1, 4) AS INT) END AS release_year,
  string_split(regexp_replace(artists, '[\\[\\]'']', '', 'g'), ', ') AS array_artist
FROM tracks
"""

TRACK_ARTISTS_SQL = f"""
SELECT name, popularity, danceability, energy, speechiness, acousticness, liveness, valence,
       release_year, artists, unnest(array_artist) AS name_artist
FROM ({PREPARED_TRACKS_SQL})
"""

YEARLY_CHART_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({PREPARED_TRACKS_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY release_year ORDER BY popularity DESC NULLS LAST,
                                   name ASC NULLS FIRST, artists ASC NULLS FIRST) AS pos FROM d)
SELECT release_year, array_artist, unnest(array_artist) AS name_artist FROM r WHERE pos <= 100
"""

ARTIST_CHART_ENTRIES_SQL = f"""
SELECT name_artist, count(*) AS count FROM ({YEARLY_CHART_SQL}) GROUP BY ALL
"""

ARTIST_CHART_ENTRIES_WITH_TIES_SQL = f"""
WITH r AS (SELECT *, rank() OVER (PARTITION BY release_year ORDER BY popularity DESC) AS rk
           FROM ({TRACK_ARTISTS_SQL}) WHERE popularity > 0)
SELECT name_artist, count(*) AS count FROM r WHERE rk <= 100 GROUP BY ALL
"""

ARTIST_CHART_YEARS_SQL = f"""
SELECT name_artist, count(DISTINCT coalesce(release_year, -2147483648)) AS count
FROM ({YEARLY_CHART_SQL}) GROUP BY ALL
"""

# Distinct (artist, year) pairs of the chart with a known year.
ARTIST_YEARS_SQL = f"""
SELECT DISTINCT name_artist, release_year FROM ({YEARLY_CHART_SQL}) WHERE release_year IS NOT NULL
"""

ARTIST_CHART_RUNS_SQL = f"""
WITH g AS (SELECT *, release_year - row_number() OVER (PARTITION BY name_artist ORDER BY release_year)
             AS island FROM ({ARTIST_YEARS_SQL}))
SELECT name_artist, min(release_year)::INT AS start_year, max(release_year)::INT AS end_year,
       (max(release_year) - min(release_year) + 1)::INT AS years
FROM g GROUP BY name_artist, island
"""

ARTIST_LONGEST_STREAK_SQL = f"""
SELECT name_artist, max(years)::BIGINT AS cnt FROM ({ARTIST_CHART_RUNS_SQL}) GROUP BY ALL
"""

ARTIST_YEAR_GAPS_SQL = f"""
SELECT name_artist, release_year,
       lag(release_year) OVER (PARTITION BY name_artist ORDER BY release_year) AS prev_year,
       (release_year - lag(release_year) OVER (PARTITION BY name_artist ORDER BY release_year))::INT AS gap
FROM ({ARTIST_YEARS_SQL})
"""

ARTIST_CHART_YEAR_LISTS_SQL = f"""
SELECT name_artist,
       coalesce(list_sort(list_distinct(list(release_year) FILTER (WHERE release_year IS NOT NULL))),
                []::INT[]) AS years
FROM ({YEARLY_CHART_SQL}) GROUP BY ALL
"""

DISTINCT_TRACK_ARTISTS_SQL = f"SELECT DISTINCT * FROM ({TRACK_ARTISTS_SQL})"

YEARLY_FEATURE_MEANS_SQL = f"""
SELECT release_year,
""" + ",\n".join(
    # the mean in millionths, rounded half up in whole numbers
    f"  ((sum(round({f} * 1000000)::HUGEINT) * 200 + count({f}) * 1000000) // (count({f}) * 2000000))::DOUBLE / 100"
    f" AS {f}_mean" for f in AUDIO_FEATURES
) + f"""
FROM ({DISTINCT_TRACK_ARTISTS_SQL}) GROUP BY ALL
"""

TRACK_FEATURES_LONG_SQL = f"""
SELECT name, name_artist, release_year, characteristic, val
FROM ({DISTINCT_TRACK_ARTISTS_SQL})
UNPIVOT INCLUDE NULLS (val FOR characteristic IN
  (danceability, energy, speechiness, acousticness, liveness, valence))
"""

YEARLY_TRACK_STATS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM ({PREPARED_TRACKS_SQL})),
s AS (SELECT release_year, count(*) AS tracks, avg(popularity) AS mean_popularity,
             avg(explicit) AS explicit_share FROM t GROUP BY ALL),
a AS (SELECT release_year, count(DISTINCT name) FILTER (WHERE name <> '') AS artists
      FROM (SELECT release_year, unnest(array_artist) AS name FROM t) GROUP BY ALL)
SELECT s.release_year, s.tracks, coalesce(a.artists, 0) AS artists, s.mean_popularity, s.explicit_share
FROM s LEFT JOIN a ON s.release_year IS NOT DISTINCT FROM a.release_year
"""
