"""CSV readers for raw deliveries (plain or gzip, with a header line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

#: Fields may be quoted; a quote inside is doubled.
QUOTING = {"quote": '"', "escape": '"'}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             sep: str = ",") -> DataFrame:
    """Read CSV files that start with a header line.

    With a schema the reader does no inference pass; without one, types are
    inferred, which reads the input twice. Gzip files are read transparently
    but cannot be split, so each becomes a single task. Leading white space in
    fields (``a, b``) is dropped.
    """
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("ignoreLeadingWhiteSpace", True)
              .option("ignoreTrailingWhiteSpace", True))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_quoted_csv(spark: SparkSession, path: str, schema: StructType | None = None,
                    multi_line: bool = False) -> DataFrame:
    """Read CSV whose fields may hold commas and doubled quotes.

    Quoted fields escape a quote by doubling it (``"a ""b"" c"``), so the
    escape character is the quote itself. ``multi_line`` allows line breaks
    inside quoted fields, at the price of reading each file in one task.
    """
    reader = (spark.read.option("header", True).options(**QUOTING)
              .option("multiLine", multi_line))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_records(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Each record of CSV files with a header line as it stands, in one column ``line``.

    Lets a job parse records itself and keep the text of those that it rejects. The
    reader is asked for a single field, so a record of several fields counts as
    corrupt and comes back whole.
    """
    found = (spark.read.options(**QUOTING).option("header", True).option("multiLine", multi_line)
             .option("columnNameOfCorruptRecord", "_record").schema("_only string, _record string").csv(path))
    return found.select(F.coalesce("_record", "_only").alias("line"))
