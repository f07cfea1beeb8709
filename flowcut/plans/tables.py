"""Loading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcut.session import prepare


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``, e.g. ``flows``, ``flow_lines`` or ``packets``."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
