"""Call logs dropped per region and day: parsing, counts and loads.

Call-log files land at ``<root>/<region>/<yyyy-MM-dd>.csv``; the region and
date of a line come from its file's path, never from the line itself. The
jobs read all deliveries of a date range in one scan, count calls per user,
region and day in one aggregation, and load the result so that reruns and
catch-up runs are idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions import delivery_date, delivery_region, trimmed, utc_date, whole_number
from quarry.operators.aggregates import global_summary
from quarry.session import run_folder
from quarry.sinks.tables import create_partitioned_table, ensure_database, replace_slices
from quarry.sources.schemas import REGION_USER_COUNTS
from quarry.sources.tables import read_table

LINE_COLUMNS = ["path", "line_no", "region", "date", "user_id", "call_region", "call_time"]
COUNT_COLUMNS = [f.name for f in REGION_USER_COUNTS.fields]
# Date range of the delivered files that the line reader keeps.
DROP_RANGE = (dt.date(2023, 10, 1), dt.date(2023, 12, 1))
# Slice that the single-slice append job counts.
APPEND_SLICE = ("MSK", dt.date(2023, 10, 5))


def _with_delivery(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_date", delivery_date("path")).where(F.col("_date").isNotNull())


def delivery_lines(lines: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Parsed lines of delivered call-log files, optionally for ``[start, end)``.

    ``lines`` holds ``path``, ``line_no`` and the three raw text fields. The
    region and date come from the path; fields are trimmed; ``user_id`` and
    ``call_time`` are read as whole numbers. Lines whose user id does not
    read (empty, a repeated header) are skipped; an unreadable call time is
    null.
    """
    parsed = _with_delivery(lines)
    if start is not None:
        parsed = parsed.where(F.col("_date") >= F.lit(start))
    if end is not None:
        parsed = parsed.where(F.col("_date") < F.lit(end))
    return (parsed.select(
        "path", "line_no",
        delivery_region("path").alias("region"),
        F.col("_date").alias("date"),
        whole_number("user_id").alias("user_id"),
        trimmed("call_region").alias("call_region"),
        whole_number("call_time", "int").alias("call_time"))
        .where(F.col("user_id").isNotNull()))


def call_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines set aside because their user id is not a whole number."""
    return lines.where(whole_number("user_id").isNull())


def region_user_counts(parsed: DataFrame) -> DataFrame:
    """Calls per (date, region, user_id) over parsed delivery lines."""
    return (parsed.groupBy("date", "region", "user_id")
            .agg(F.count(F.lit(1)).alias("count")).select(*COUNT_COLUMNS))


def user_call_time_totals(parsed: DataFrame) -> DataFrame:
    """Calls and total call time per user over all delivery lines."""
    return (parsed.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("call_time").cast("bigint").alias("total_call_time")))


def user_field_counts(parsed: DataFrame) -> DataFrame:
    """Per user: lines carrying a region, and lines with a readable call time."""
    return (parsed.groupBy("user_id")
            .agg(F.count_if(F.col("call_region") != "").alias("call_region"),
                 F.count("call_time").alias("call_time")))


def call_time_summary(parsed: DataFrame) -> DataFrame:
    """One row: number of calls and mean call time."""
    return global_summary(parsed, "call_time", "calls", "mean_call_time")


def region_daily_totals(parsed: DataFrame) -> DataFrame:
    """Calls, distinct callers and total call time per region and day."""
    return (parsed.groupBy("date", "region")
            .agg(F.count(F.lit(1)).alias("calls"), F.countDistinct("user_id").alias("users"),
                 F.sum("call_time").cast("bigint").alias("total_call_time")))


def deliveries(files: DataFrame) -> DataFrame:
    """Delivered call-log files of a landing listing, with region and date."""
    return (_with_delivery(files)
            .select("path", delivery_region("path").alias("region"), F.col("_date").alias("date"),
                    "size_bytes", "modified_at"))


def drop_file_sizes(files: DataFrame) -> DataFrame:
    """Byte size of every delivered file, zero-byte files included."""
    return deliveries(files).select("path", "region", "date", "size_bytes")


def regions_with_data(files: DataFrame) -> DataFrame:
    """Distinct (date, region) with at least one non-empty delivery."""
    return deliveries(files).where(F.col("size_bytes") > 0).select("date", "region").distinct()


def late_drop_files(files: DataFrame, min_days: int = 2) -> DataFrame:
    """Deliveries written ``min_days`` or more days after their day (UTC)."""
    d = deliveries(files).withColumn("days_late", F.datediff(utc_date("modified_at"), F.col("date")))
    return d.where(F.col("days_late") >= min_days).select("path", "region", "date", "modified_at", "days_late")


def write_region_count_files(counts: DataFrame, root: str) -> DataFrame:
    """Write ``user_id,count`` CSV per region and day under ``region=/date=``.

    Only the region/date folders present in ``counts`` are replaced, so a
    rerun for some slices leaves the others alone. A rebalance on the slice
    columns lets adaptive execution split a large slice (one region can carry
    half the calls) over several writers instead of one. Returns the rows
    read back from the files, with region and date taken from the folder
    names.
    """
    (counts.select("region", "date", "user_id", "count")
     .hint("rebalance", "region", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).partitionBy("region", "date").csv(root))
    return read_region_count_files(counts.sparkSession, root)


def read_region_count_files(spark: SparkSession, root: str) -> DataFrame:
    """Read per-slice count files written by :func:`write_region_count_files`."""
    df = (spark.read.option("header", True).option("basePath", root)
          .schema("user_id bigint, count bigint, region string, date date").csv(root))
    return df.select(*COUNT_COLUMNS)


def ensure_serving_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the per-slice serving table (partitioned by date and region)."""
    create_partitioned_table(spark, table, REGION_USER_COUNTS, ["date", "region"], location)


def reload_region_days(lines: DataFrame, table: str, start: dt.date, end: dt.date) -> DataFrame:
    """Recompute call counts for ``[start, end)`` and replace those slices.

    Every (date, region) slice of the range is replaced by its fresh counts
    and slices of the range without lines are dropped, all in one step that
    readers see at once; slices outside the range are untouched. Rerunning, also
    after a failed run, gives the same table. Returns the table after the run.
    """
    spark = lines.sparkSession
    ensure_serving_table(spark, table)
    fresh = region_user_counts(delivery_lines(lines, start, end))
    replace_slices(fresh, table, lambda part: start.isoformat() <= (part["date"] or "") < end.isoformat())
    return spark.table(table).select(*COUNT_COLUMNS)


def catch_up_call_slices(files: DataFrame, lines: DataFrame, table: str, since: dt.datetime) -> DataFrame:
    """Reload the (date, region) slices that got a delivery at or after ``since``.

    ``files`` is the listing of the landing folder and ``since`` the time of the last run
    (with its time zone). A slice that got a late file is counted anew from all its
    files, early ones too; the others are left alone. All slices change in one step, so a
    run that fails changes nothing, and a rerun gives the same table. Returns the table.
    """
    spark = lines.sparkSession
    ensure_serving_table(spark, table)
    delivered = deliveries(files)
    # one row for each slice that changed
    changed = delivered.where(F.col("modified_at") >= F.timestamp_seconds(F.lit(since.timestamp()))) \
        .select("date", "region").distinct().collect()
    if changed:
        days = [r.date for r in changed]
        slices = spark.createDataFrame(changed, "date date, region string")
        paths = delivered.join(slices, ["date", "region"], "left_semi").select("path")
        within = delivery_lines(lines, min(days), max(days) + dt.timedelta(days=1))
        late = {(r.date.isoformat(), r.region) for r in changed}
        replace_slices(region_user_counts(within.join(paths, "path", "left_semi")), table,
                       lambda part: (part["date"], part["region"]) in late)
    return spark.table(table).select(*COUNT_COLUMNS)


def call_delivery_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files, empty files, lines and unusable lines of every region on every day.

    The days run from the first to the last delivery of any region, so a day on which a
    region delivered nothing shows with zeros. Lines of files that are not listed are
    left out. Lines are counted for each file before they meet the listing.
    """
    by_file = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"),
                                        F.count_if(whole_number("user_id").isNull()).alias("rejected_lines"))
    found = (deliveries(files).join(by_file, "path", "left").groupBy("date", "region")
             .agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
                  F.sum("lines").alias("lines"), F.sum("rejected_lines").alias("rejected_lines")))
    days = found.agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    # one row for each region and calendar day, however many files there are
    calendar = found.select("region").distinct().crossJoin(days)
    return calendar.join(found, ["date", "region"], "left").na.fill(0).select(
        "date", "region", "files", "empty_files", "lines", "rejected_lines")


def append_region_day_counts(lines: DataFrame, table: str, region: str, day: dt.date) -> DataFrame:
    """Count calls per user for one region and day and append to ``table``.

    The table is created if absent. Earlier rows stay; a second run appends
    the same rows again, as an append-only load does. Returns the rows this
    run appended.
    """
    spark = lines.sparkSession
    parsed = delivery_lines(lines, day, day + dt.timedelta(days=1)).where(F.col("region") == region)
    counts = region_user_counts(parsed)
    ensure_database(spark, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (date date, region string, user_id bigint, "
              "count bigint) USING parquet")
    staged = counts.checkpoint(eager=True)
    staged.write.insertInto(table, overwrite=False)
    return staged


# --- jobs over stored tables ------------------------------------------------

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "call_lines")


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "drop_files")


def load_delivery_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed delivery lines of the stored ``call_lines`` table."""
    return delivery_lines(_lines(spark, base_dir))


def run_read_region_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery lines of files dated in the drop range."""
    return delivery_lines(_lines(spark, base_dir), *DROP_RANGE).select(*LINE_COLUMNS)


def run_call_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose user id does not read."""
    return call_line_rejects(_lines(spark, base_dir))


def run_regions_with_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions that delivered a file, per day."""
    return regions_with_data(_files(spark, base_dir))


def run_drop_file_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of delivered files."""
    return drop_file_sizes(_files(spark, base_dir))


def run_call_delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries of every region on every day of the landing folder's span."""
    return call_delivery_audit(read_table(spark, base_dir, "drop_files"), read_table(spark, base_dir, "call_lines"))


def run_late_drop_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries two or more days late."""
    return late_drop_files(_files(spark, base_dir))


def run_region_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls per user, region and day."""
    return region_user_counts(load_delivery_lines(spark, base_dir))


def run_user_call_time_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls and total call time per user."""
    return user_call_time_totals(load_delivery_lines(spark, base_dir))


def run_user_field_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user counts of filled fields."""
    return user_field_counts(load_delivery_lines(spark, base_dir))


def run_call_time_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls and mean call time over all lines."""
    return call_time_summary(load_delivery_lines(spark, base_dir))


def run_region_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and day: calls, callers, call time."""
    return region_daily_totals(load_delivery_lines(spark, base_dir))


def run_write_region_count_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write per-slice count files to a fresh folder and read them back."""
    root = run_folder(spark, "write_region_count_files") + "/region_counts"
    return write_region_count_files(region_user_counts(load_delivery_lines(spark, base_dir)), root)


def run_append_region_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append one slice's counts to a fresh serving table."""
    folder = run_folder(spark, "append_region_day_counts")
    table = "quarry_serving.region_user_counts_" + folder.rsplit("/", 1)[-1][:12]
    spark.sql("CREATE DATABASE IF NOT EXISTS quarry_serving")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (date date, region string, user_id bigint, "
              f"count bigint) USING parquet LOCATION '{folder}/table'")
    return append_region_day_counts(_lines(spark, base_dir), table, *APPEND_SLICE)


# --- DuckDB statements of the same results, over ``call_lines``/``drop_files`` -

_DELIVERY = r"^(.*/)?([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"

# Parsed delivery lines of every file date.
DELIVERY_LINES_SQL = f"""
WITH d AS (
  SELECT *, try_strptime(regexp_extract(path, '{_DELIVERY}', 3), '%Y-%m-%d')::DATE AS d
  FROM call_lines WHERE regexp_matches(path, '{_DELIVERY}'))
SELECT path, line_no, regexp_extract(path, '{_DELIVERY}', 2) AS region, d AS date,
       CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END
         AS user_id,
       trim(call_region) AS call_region,
       CASE WHEN regexp_full_match(trim(call_time), '[+-]?[0-9]+') THEN TRY_CAST(trim(call_time) AS INT) END
         AS call_time
FROM d WHERE d IS NOT NULL
  AND regexp_full_match(trim(user_id), '[+-]?[0-9]+') AND TRY_CAST(trim(user_id) AS BIGINT) IS NOT NULL
"""

READ_REGION_DROPS_SQL = f"""
SELECT * FROM ({DELIVERY_LINES_SQL})
WHERE date >= DATE '2023-10-01' AND date < DATE '2023-12-01'
"""

CALL_LINE_REJECTS_SQL = """
SELECT * FROM call_lines
WHERE NOT coalesce(regexp_full_match(trim(user_id), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(user_id) AS BIGINT) IS NOT NULL, false)
"""

REGION_USER_COUNTS_SQL = f"""
SELECT date, region, user_id, count(*) AS count FROM ({DELIVERY_LINES_SQL}) GROUP BY ALL
"""

USER_CALL_TIME_TOTALS_SQL = f"""
SELECT user_id, count(*) AS calls, sum(call_time)::BIGINT AS total_call_time
FROM ({DELIVERY_LINES_SQL}) GROUP BY ALL
"""

USER_FIELD_COUNTS_SQL = f"""
SELECT user_id, count(*) FILTER (WHERE call_region <> '') AS call_region,
       count(call_time) AS call_time
FROM ({DELIVERY_LINES_SQL}) GROUP BY ALL
"""

CALL_TIME_SUMMARY_SQL = f"""
SELECT count(*) AS calls, avg(call_time) AS mean_call_time FROM ({DELIVERY_LINES_SQL})
"""

REGION_DAILY_TOTALS_SQL = f"""
SELECT date, region, count(*) AS calls, count(DISTINCT user_id) AS users,
       sum(call_time)::BIGINT AS total_call_time
FROM ({DELIVERY_LINES_SQL}) GROUP BY ALL
"""

# Delivered files of the landing listing.
DELIVERIES_SQL = f"""
WITH d AS (
  SELECT *, try_strptime(regexp_extract(path, '{_DELIVERY}', 3), '%Y-%m-%d')::DATE AS d
  FROM drop_files WHERE regexp_matches(path, '{_DELIVERY}'))
SELECT path, regexp_extract(path, '{_DELIVERY}', 2) AS region, d AS date, size_bytes, modified_at
FROM d WHERE d IS NOT NULL
"""

DROP_FILE_SIZES_SQL = f"SELECT path, region, date, size_bytes FROM ({DELIVERIES_SQL})"

REGIONS_WITH_DATA_SQL = f"SELECT DISTINCT date, region FROM ({DELIVERIES_SQL}) WHERE size_bytes > 0"

LATE_DROP_FILES_SQL = f"""
SELECT path, region, date, modified_at,
       (CAST(timezone('UTC', modified_at) AS DATE) - date)::INT AS days_late
FROM ({DELIVERIES_SQL})
WHERE (CAST(timezone('UTC', modified_at) AS DATE) - date) >= 2
"""

CALL_DELIVERY_AUDIT_SQL = r"""
WITH d AS (SELECT *, regexp_extract(path, '([^/]+)/[^/]+$', 1) AS region,
                  TRY_CAST(regexp_extract(path, '[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})[.]csv$', 1) AS DATE) AS date
           FROM drop_files),
f AS (SELECT * FROM d WHERE date IS NOT NULL),
l AS (SELECT path, count(*) AS lines, count(*) FILTER (
        WHERE NOT coalesce(regexp_full_match(trim(user_id), '[+-]?[0-9]+'), false)) AS rejected FROM call_lines GROUP BY path),
g AS (SELECT date, region, count(*) AS files, count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
             sum(lines) AS lines, sum(rejected) AS rejected_lines FROM f LEFT JOIN l USING (path) GROUP BY ALL),
c AS (SELECT region, CAST(day AS DATE) AS date FROM (SELECT DISTINCT region FROM f),
        (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day FROM f))
SELECT date, region, coalesce(files, 0), coalesce(empty_files, 0), coalesce(lines, 0), coalesce(rejected_lines, 0)
FROM c LEFT JOIN g USING (date, region)
"""
