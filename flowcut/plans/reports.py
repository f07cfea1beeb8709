"""Reports over the flow table and its blocks: sizes, label mix, late flows, balance.

All are grouped aggregations with partial (map-side) aggregation; the block
reports start from block ids only and never render JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcut.operators import features as FT
from flowcut.operators.dataset import with_blocks
from flowcut.plans.block_jobs import anchored_blocks_sql
from flowcut.plans.tables import table
from flowcut.spec import V1_SPEC, BlockSpec

REPORT_SPEC = BlockSpec("time", 60.0)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.records_from_table(table(spark, data_dir, "flows"))


def _blocked(spark: SparkSession, data_dir: str, *extra) -> DataFrame:
    records = _records(spark, data_dir).select("capture", "seq", "t", "keep", "keep_v1", *extra)
    return with_blocks(records, REPORT_SPEC)


def block_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    sizes = _blocked(spark, data_dir).groupBy("capture", "block_id").agg(F.count(F.lit(1)).alias("n"))
    return sizes.groupBy("capture").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.min("n").alias("min_flows"),
        F.max("n").alias("max_flows"),
        (F.sum("n") / F.count(F.lit(1))).cast("double").alias("avg_flows"),
    )


def block_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block: distinct label pairs, the most common protocol and its share."""
    blocked = _blocked(spark, data_dir, "ndpi").select(
        "capture", "block_id", FT.label_proto().alias("proto"), FT.label_cat().alias("cat")
    )
    # One count by label pair, rolled up twice, so the blocks are cut only once.
    pairs = blocked.groupBy("capture", "block_id", "proto", "cat").agg(F.count(F.lit(1)).alias("n"))
    protos = pairs.groupBy("capture", "block_id", "proto").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("labels"))
    mix = protos.groupBy("capture", "block_id").agg(
        F.sum("n").alias("flow_count"),
        F.sum("labels").alias("distinct_labels"),
        # Most flows first, then the smallest protocol string.
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("proto").alias("proto"))).alias("best"),
    )
    return mix.select(
        "capture", "block_id", "flow_count", "distinct_labels",
        F.col("best.proto").alias("top_proto"),
        (-F.col("best.neg") / F.col("flow_count")).alias("top_share"),
    )


def late_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture: flows earlier than their block's anchor, and the largest gap."""
    blocked = _blocked(spark, data_dir)
    late = F.col("t") < F.col("anchor")
    return blocked.groupBy("capture").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(late).alias("late_flows"),
        F.max(F.when(late, F.col("anchor") - F.col("t"))).alias("max_lateness"),
    )


def repeated_flow_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow ids seen more than once in one block (repeated keys in its truth object)."""
    blocked = _blocked(spark, data_dir, "flow_id").withColumn("id", FT.flow_key())
    return (
        blocked.groupBy("capture", "block_id", "id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _records(spark, data_dir).filter("keep")
    counts = kept.groupBy("capture", FT.label_proto().alias("proto"), FT.label_cat().alias("cat")).agg(
        F.count(F.lit(1)).alias("flows")
    )
    per_capture = Window.partitionBy("capture")
    return counts.withColumn("share", F.col("flows") / F.sum("flows").over(per_capture))


def encrypted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _records(spark, data_dir).filter("keep")
    encrypted = F.coalesce(F.col("ndpi.encrypted") != 0, F.lit(False))
    return (
        kept.groupBy("capture", FT.label_cat().alias("cat"))
        .agg(F.count(F.lit(1)).alias("flows"), F.count_if(encrypted).alias("encrypted_flows"))
        .withColumn("share", F.col("encrypted_flows") / F.col("flows"))
    )


def top_hosts_by_flows(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per capture, the hosts with the most flows (ties by host name)."""
    kept = _records(spark, data_dir).filter("keep")
    counts = kept.groupBy("capture", FT.context_group()["host"].alias("host")).agg(
        F.count(F.lit(1)).alias("flows")
    )
    order = Window.partitionBy("capture").orderBy(F.col("flows").desc(), F.col("host").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .select("capture", F.col("rank").cast("int").alias("rank"), "host", "flows")
    )


def compare_v1_v2_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-second blocks of both versions per capture, and how many v1 blocks v2 keeps whole."""
    records = _records(spark, data_dir).select("capture", "seq", "t", "keep", "keep_v1")
    v2 = with_blocks(records, BlockSpec("time", 0.5))
    v1 = with_blocks(records, V1_SPEC)

    def spans(blocked):
        # Blocks hold consecutive kept flows and every v1-kept flow is v2-kept,
        # so a v1 block equals a v2 block exactly when both have the same
        # first seq, last seq and number of flows.
        return blocked.groupBy("capture", "block_id").agg(
            F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")
        )

    # Equal blocks of both versions meet in one group, so each version is cut and read once.
    blocks = spans(v1).withColumns({"v1": F.lit(1), "v2": F.lit(0)}).union(spans(v2).withColumns({"v1": F.lit(0), "v2": F.lit(1)}))
    matched = blocks.groupBy("capture", "lo", "hi", "n").agg(F.sum("v1").alias("v1"), F.sum("v2").alias("v2"))
    return matched.groupBy("capture").agg(
        F.sum(F.col("n") * F.col("v1")).alias("v1_flows"),
        F.sum(F.col("n") * F.col("v2")).alias("v2_flows"),
        F.sum("v1").alias("v1_blocks"),
        F.sum("v2").alias("v2_blocks"),
        F.count_if((F.col("v1") > 0) & (F.col("v2") > 0)).alias("same_blocks"),
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of flow duration per ground-truth protocol.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), so a protocol holding a third of all flows costs no more
    memory than a small one.
    """
    kept = _records(spark, data_dir).filter(F.col("keep") & F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        kept.groupBy(FT.label_proto().alias("proto"))
        .agg(F.count(F.lit(1)).alias("flows"), q.alias("q"))
        .select("proto", "flows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views), as a check of the reports
# ---------------------------------------------------------------------------

_BLOCKS_60 = anchored_blocks_sql(60.0)

BLOCK_SIZE_STATS_SQL = f"""
WITH b AS ({_BLOCKS_60}),
s AS (SELECT capture, block_id, count(*) AS n FROM b GROUP BY ALL)
SELECT capture, count(*) AS blocks, min(n) AS min_flows, max(n) AS max_flows,
       sum(n) / count(*) AS avg_flows
FROM s GROUP BY capture"""

LATE_FLOW_REPORT_SQL = f"""
WITH b AS ({_BLOCKS_60})
SELECT capture, count(*) AS flows, count_if(t < anchor) AS late_flows,
       max(CASE WHEN t < anchor THEN anchor - t END) AS max_lateness
FROM b GROUP BY capture"""

REPEATED_FLOW_IDS_SQL = f"""
WITH b AS ({_BLOCKS_60})
SELECT capture, block_id, id, count(*) AS occurrences
FROM b GROUP BY ALL HAVING count(*) >= 2"""

BLOCK_LABEL_MIX_SQL = f"""
WITH b AS ({_BLOCKS_60}),
p AS (SELECT capture, block_id, proto, count(*) AS n FROM b GROUP BY ALL),
top AS (SELECT capture, block_id, arg_min(proto, (-n, proto)) AS top_proto, max(n) AS top_n, sum(n) AS flow_count
        FROM p GROUP BY ALL),
d AS (SELECT capture, block_id, count(DISTINCT (proto, cat)) AS distinct_labels FROM b GROUP BY ALL)
SELECT capture, block_id, flow_count, distinct_labels, top_proto, top_n / flow_count AS top_share
FROM top JOIN d USING (capture, block_id)"""

LABEL_BALANCE_SQL = """
WITH k AS (SELECT capture, coalesce(ndpi.proto, 'unknown') AS proto, coalesce(ndpi.category, 'unknown') AS cat
           FROM flows WHERE src_ip IS NOT NULL),
c AS (SELECT capture, proto, cat, count(*) AS flows FROM k GROUP BY capture, proto, cat)
SELECT capture, proto, cat, flows, flows / sum(flows) OVER (PARTITION BY capture) AS share FROM c"""

ENCRYPTED_SHARE_SQL = """
SELECT capture, coalesce(ndpi.category, 'unknown') AS cat, count(*) AS flows,
       count_if(coalesce(ndpi.encrypted, 0) <> 0) AS encrypted_flows,
       count_if(coalesce(ndpi.encrypted, 0) <> 0) / count(*) AS share
FROM flows WHERE src_ip IS NOT NULL GROUP BY ALL"""

TOP_HOSTS_BY_FLOWS_SQL = """
WITH c AS (SELECT capture, coalesce(ndpi.hostname, 'none') AS host, count(*) AS flows
           FROM flows WHERE src_ip IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY capture ORDER BY flows DESC, host) AS rank FROM c)
SELECT capture, CAST(rank AS INTEGER) AS rank, host, flows FROM r WHERE rank <= 5"""
