"""Numbering rows within a group without a window over the whole group.

A window ``row_number() OVER (PARTITION BY capture ORDER BY ...)`` puts a
whole capture into one task, and one capture may hold a third of all rows.
Here the rows are first cut into buckets of a coarse key that never decreases
along the order (a minute of time, a range of line numbers); bucket sizes are
summed in a small window over the bucket table, and each row adds its number
inside its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcut.session import tasks_for


def with_ordinal(
    df: DataFrame, part_cols: list[str], order_cols: list[Column | str], bucket: Column, name: str = "ordinal"
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in its ``part_cols`` group by ``order_cols``.

    ``bucket`` must not decrease along ``order_cols`` within a group.  ``df`` is read
    three times (its rows are counted first), so it should be a written table.
    """
    bucketed = df.withColumn("_bucket", bucket)
    sizes = bucketed.groupBy(*part_cols, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*part_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *part_cols, "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*part_cols, "_bucket").orderBy(*order_cols)
    tasks = tasks_for(df.sparkSession, df.count())
    return (
        bucketed.repartition(tasks, *part_cols, "_bucket")
        .join(offsets, [*part_cols, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(inside) - 1).cast("bigint"))
        .drop("_bucket", "_offset")
    )
