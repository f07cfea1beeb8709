"""Finding files on storage, and dealing the work on them to tasks."""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from flowcut.sinks.files import open_filesystem

MOST_TASKS = 10_000


def list_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``path`` and ``size`` of each file named, or in a folder named at any depth; a path that does not exist is an error.

    Paths are taken as they are: no character is a wildcard, and no name is hidden.
    """
    found = []
    for path in [paths] if isinstance(paths, str) else paths:
        filesystem, root = open_filesystem(path)
        info = filesystem.get_file_info(root)
        if info.type == pafs.FileType.NotFound:
            raise FileNotFoundError(path)
        inside = filesystem.get_file_info(pafs.FileSelector(root, recursive=True)) if info.type == pafs.FileType.Directory else [info]
        found += [(path.rstrip("/") + x.path[len(root):], x.size) for x in inside if x.type == pafs.FileType.File]
    return spark.createDataFrame(found, "path string, size long")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal few rows, each of which is much work, to as many tasks."""
    return rows.repartition(max(1, min(rows.count(), MOST_TASKS)), *keys)
