"""The listing of collected capture and flow files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcut.functions.scalars import capture_name


def catalog_captures(captures: DataFrame) -> DataFrame:
    """Each listed file's capture name, and whether another listed file gives the same name.

    Jobs must reject a name given by two files, as their flows would be cut
    into one capture's blocks.
    """
    named = captures.select("capture_id", "path", capture_name(F.col("path")).alias("capture"))
    same_name = Window.partitionBy("capture")
    return named.withColumn("name_clash", F.count(F.lit(1)).over(same_name) > 1)


# Reference SQL (DuckDB, tables as views), as a check of the naming rule.
CATALOG_CAPTURES_SQL = """
WITH n AS (
  SELECT capture_id, path,
         regexp_replace(regexp_replace(regexp_extract(path, '[^/]*$', 0), '\\.[^.]*$', ''), '_ndpiReader$', '')
           AS capture
  FROM captures)
SELECT capture_id, path, capture, count(*) OVER (PARTITION BY capture) > 1 AS name_clash FROM n"""
