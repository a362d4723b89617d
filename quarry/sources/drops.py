"""Call-log file drops read straight from a landing folder.

Deliveries sit at ``<root>/<region>/<yyyy-MM-dd>.csv``. One glob scan reads
all of them; the region and date of every line come from the file's path
(``_metadata.file_path``), so no per-region or per-day loop is needed and a
day or region without a file simply adds no rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions import delivery_date
from quarry.sources.schemas import CALL_FILE


def read_drop_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of every ``<root>/*/*.csv`` file with the file's path.

    Fields are read as text with a declared schema; the header line of each
    file is skipped. Returns ``path`` and the three raw fields; parse them
    with :func:`quarry.plans.calls.delivery_lines`.
    """
    lines = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", True)
             .option("pathGlobFilter", "*.csv").schema(CALL_FILE).csv(f"{root.rstrip('/')}/*/"))
    return lines.select(F.col("_metadata.file_path").alias("path"), "user_id", "call_region", "call_time")


def read_region_drops(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Lines of files dated in ``[start, end)``, with region and date from the path.

    Days or regions without a file add no rows; a root with no file at all
    gives an empty result instead of an error.
    """
    from quarry.plans.calls import delivery_lines

    try:
        lines = read_drop_lines(spark, root)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], "path string, region string, date date, user_id bigint, "
                                         "call_region string, call_time int")
    return delivery_lines(lines.withColumn("line_no", F.lit(None).cast("int")), start, end).drop("line_no")


def list_drop_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the landing folder: ``path``, ``size_bytes``, ``modified_at``.

    Uses the binary-file source with only its metadata columns selected, so
    file contents are never read. That source leaves out zero-byte files,
    which therefore count as not delivered.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return files.select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def regions_with_files(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Regions that delivered a non-empty file for ``day``."""
    listing = list_drop_files(spark, root)
    return (listing.where((delivery_date("path") == F.lit(day)) & (F.col("size_bytes") > 0))
            .select(F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("region")).distinct())
