"""A Spark data source that lists a folder tree: path, size and last write time.

Unlike the binary-file source it also lists empty files and names that start with an
underscore. Folders are listed in Spark tasks, through the file systems that Arrow
knows (local, HDFS, S3, GCS).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Folders are opened on the driver until there are so many to list in tasks.
ENOUGH_FOLDERS = 64
LISTED = pa.schema([("path", pa.string()), ("size_bytes", pa.int64()), ("modified_at", pa.timestamp("us", "UTC"))])


def _opened(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if root.startswith("file:"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    system, path = (fs.LocalFileSystem(), root) if root.startswith("/") else fs.FileSystem.from_uri(root)
    return system, path.rstrip("/")


class Folder(InputPartition):
    """A folder to list, with everything below it if ``deep``."""

    def __init__(self, path: str, deep: bool):
        self.path, self.deep = path, deep


class ListingReader(DataSourceReader):
    """Lists the files below a root folder."""

    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[Folder]:
        """Every folder exactly once: the upper ones alone, the lower ones with all below."""
        system, root = _opened(self.root)
        upper, lower = [], [root]
        while lower and len(lower) < ENOUGH_FOLDERS:
            upper += lower
            lower = [f.path for folder in lower for f in system.get_file_info(fs.FileSelector(folder))
                     if f.type == fs.FileType.Directory]
        return [Folder(p, False) for p in upper] + [Folder(p, True) for p in lower]

    def read(self, partition: Folder) -> Iterator[pa.RecordBatch]:
        """The files of one folder, with paths below the root."""
        system, root = _opened(self.root)
        files = [f for f in system.get_file_info(fs.FileSelector(partition.path, recursive=partition.deep))
                 if f.type == fs.FileType.File]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f.path[len(root):] for f in files], pa.string()), pa.array([f.size for f in files], pa.int64()),
             pa.array([f.mtime_ns // 10**9 * 10**6 for f in files], pa.int64()).cast(LISTED.field(2).type)], schema=LISTED)


class FolderListing(DataSource):
    """``spark.read.format("folder_listing").load(root)``."""

    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return "path string, size_bytes bigint, modified_at timestamp"

    def reader(self, schema) -> ListingReader:
        return ListingReader(self.options["path"])


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` at any depth.

    ``path`` starts with ``/`` below the root and is exactly as named; ``modified_at`` is
    cut to whole seconds. The folder is listed anew whenever the result is computed.
    """
    spark.dataSource.register(FolderListing)
    return spark.read.format("folder_listing").load(root)
