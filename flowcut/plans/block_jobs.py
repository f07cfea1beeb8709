"""Block dataset jobs: flows in, blocks of model input and ground truth out.

The jobs check their spec before reading anything, cut each capture's flows
into blocks and write the block table.  The named-file export is a separate
sink (``flowcut.sinks.block_files``) because two small files per block is a
great many files; the Parquet block table is the primary output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcut.functions.scalars import capture_name
from flowcut.operators import features as FT
from flowcut.operators.blocks import DEFAULT_CHUNK_ROWS
from flowcut.operators.dataset import build_blocks, with_blocks
from flowcut.session import materialize, scratch_path
from flowcut.sources.flow_lines import require_unique_captures
from flowcut.spec import V1_SPEC, BlockSpec, parse_spec
from flowcut.plans.tables import table

TIME_60 = ("v2", "time", "60")
COUNT_50 = ("v2", "count", "50")


def table_blocks(flows: DataFrame, spec: BlockSpec, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Blocks of a typed flow table (``capture``, ``seq`` and the flow fields)."""
    return build_blocks(FT.records_from_table(flows), spec, chunk_rows)


def line_records(lines: DataFrame) -> DataFrame:
    """Flow records of raw extractor lines, parsed once and written to the shared folder.

    The blocking steps read the records several times; parsing JSON is the
    costly part, so it runs once.  Fails when two files give one capture name.
    """
    require_unique_captures(lines)
    return materialize(FT.records_from_lines(FT.parse_lines(lines)), "flow-records")


def line_times(lines: DataFrame) -> DataFrame:
    """``capture``, ``seq``, ``t`` and the filter columns of raw lines, parsed once: all that block ids need."""
    records = FT.records_from_lines(FT.parse_lines(lines))
    return materialize(records.select("capture", "seq", "t", "keep", "keep_v1"), "line-times")


def line_blocks(lines: DataFrame, spec: BlockSpec, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Blocks of raw extractor lines (``file_path``, ``line_no``, ``line``)."""
    return build_blocks(line_records(lines), spec, chunk_rows)


def write_block_table(blocks: DataFrame, path: str) -> DataFrame:
    """Write blocks as Parquet (replacing an earlier table at ``path``) and read them back.

    The JSON texts take about half the space with zstd that they take with Spark's default.
    """
    blocks.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return blocks.sparkSession.read.parquet(path)


def _write(spark: SparkSession, blocks: DataFrame, name: str) -> DataFrame:
    return write_block_table(blocks, scratch_path(spark, name))


# ---------------------------------------------------------------------------
# Queries over a data folder
# ---------------------------------------------------------------------------

def flow_table_to_time_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = parse_spec(*TIME_60)
    return _write(spark, table_blocks(table(spark, data_dir, "flows"), spec), "blocks-time60")


def flow_table_to_count_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = parse_spec(*COUNT_50)
    return _write(spark, table_blocks(table(spark, data_dir, "flows"), spec), "blocks-count50")


def flow_files_to_time_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = parse_spec(*TIME_60)
    return _write(spark, line_blocks(table(spark, data_dir, "flow_lines"), spec), "line-blocks-time60")


def flow_files_to_count_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = parse_spec(*COUNT_50)
    return _write(spark, line_blocks(table(spark, data_dir, "flow_lines"), spec), "line-blocks-count50")


def flow_files_to_v1_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write(spark, line_blocks(table(spark, data_dir, "flow_lines"), V1_SPEC), "line-blocks-v1")


def _ids(records: DataFrame, spec: BlockSpec) -> DataFrame:
    return with_blocks(records, spec).select("capture", "seq", "block_id")


def time_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block id of every kept flow, half-second anchored blocks, ``>=`` boundary."""
    return _ids(FT.records_from_table(table(spark, data_dir, "flows")), BlockSpec("time", 0.5))


def time_blocks_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block id of every kept flow under the first version's rules."""
    return _ids(FT.records_from_table(table(spark, data_dir, "flows")), V1_SPEC)


def count_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block id of every kept flow, count blocks of limit 2.9 (two flows each)."""
    return _ids(FT.records_from_table(table(spark, data_dir, "flows")), parse_spec("v2", "count", "2.9"))


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every block of the flow-file time job with anchor, size and line span, no JSON built."""
    blocked = with_blocks(line_times(table(spark, data_dir, "flow_lines")), parse_spec(*TIME_60))
    return blocked.groupBy("capture", "block_id").agg(
        F.min("anchor").alias("anchor"),
        F.count(F.lit(1)).alias("flow_count"),
        F.min("seq").alias("first_line"),
        F.max("seq").alias("last_line"),
    )


def capture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks per capture over every listed capture and flow file; 0 when none."""
    lines = table(spark, data_dir, "flow_lines")
    blocked = with_blocks(line_times(lines), parse_spec(*TIME_60))
    counts = blocked.groupBy("capture").agg((F.max("block_id") + 1).alias("block_count"))
    names = (
        table(spark, data_dir, "captures").select(capture_name(F.col("path")).alias("capture"))
        .unionByName(lines.select(capture_name(F.col("file_path")).alias("capture")))
        .distinct()
    )
    return names.join(counts, "capture", "left").select(
        "capture", F.coalesce("block_count", F.lit(0)).cast("bigint").alias("block_count")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views) for the block ids, as a check
# ---------------------------------------------------------------------------

def anchored_blocks_sql(width: float, strict: bool = False, require_time: bool = False) -> str:
    """Anchored time blocks of the flow table as a recursive query, one level per flow.

    Output ``capture, seq, block_id, anchor, t`` plus the label and id
    columns, one row per kept flow (copies included).
    """
    op = ">" if strict else ">="
    time_filter = " AND first_seen IS NOT NULL" if require_time else ""
    return f"""
WITH RECURSIVE f AS MATERIALIZED (
  SELECT capture, seq, coalesce(first_seen, 0) AS t,
         coalesce(ndpi.proto, 'unknown') AS proto, coalesce(ndpi.category, 'unknown') AS cat,
         CAST(coalesce(flow_id, 0) AS VARCHAR) AS id,
         row_number() OVER (PARTITION BY capture ORDER BY seq) AS rn
  FROM flows WHERE src_ip IS NOT NULL{time_filter}),
w AS (
  SELECT capture, rn, t AS anchor, CAST(0 AS BIGINT) AS block_id FROM f WHERE rn = 1
  UNION ALL
  SELECT f.capture, f.rn,
         CASE WHEN f.t - w.anchor {op} {width!r} THEN f.t ELSE w.anchor END,
         w.block_id + CAST(f.t - w.anchor {op} {width!r} AS INT)
  FROM w JOIN f ON f.capture = w.capture AND f.rn = w.rn + 1)
SELECT f.capture, f.seq, w.block_id, w.anchor, f.t, f.proto, f.cat, f.id
FROM f JOIN w USING (capture, rn)"""


TIME_BLOCKS_SQL = f"SELECT capture, seq, block_id FROM ({anchored_blocks_sql(0.5)})"
TIME_BLOCKS_INCLUSIVE_SQL = (
    f"SELECT capture, seq, block_id FROM ({anchored_blocks_sql(0.5, strict=True, require_time=True)})"
)
COUNT_BLOCKS_SQL = """
SELECT capture, seq, (row_number() OVER (PARTITION BY capture ORDER BY seq) - 1) // 2 AS block_id
FROM flows WHERE src_ip IS NOT NULL"""
