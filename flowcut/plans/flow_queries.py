"""Per-flow projections and line checks over a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  The
feature projections read the typed ``flows`` table; the line checks read the
raw extractor lines of ``flow_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcut.functions import json_values as J
from flowcut.operators import features as FT
from flowcut.plans.tables import table


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow records of the typed flow table."""
    return FT.records_from_table(table(spark, data_dir, "flows"))


def kept_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow records kept by the second version's rule (``src_ip`` present)."""
    return flow_records(spark, data_dir).filter(F.col("keep"))


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.parse_lines(table(spark, data_dir, "flow_lines"))


def line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.records_from_lines(parsed_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Feature groups of the typed flow table
# ---------------------------------------------------------------------------

def network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    g = FT.network_group()
    return kept_flows(spark, data_dir).select(
        "capture", "seq",
        g["src"].alias("src"), g["dst"].alias("dst"),
        g["sp"].cast("bigint").alias("sp"), g["dp"].cast("bigint").alias("dp"),
        g["proto"].alias("proto"), g["enc"].cast("bigint").alias("enc"),
    )


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    g = FT.context_group()
    return kept_flows(spark, data_dir).select(
        "capture", "seq", g["host"].alias("host"),
        g["start"].cast("double").alias("start"), g["dur"].cast("double").alias("dur"),
    )


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    g = FT.volume_group()
    return kept_flows(spark, data_dir).select(
        "capture", "seq", g["ratio"].cast("double").alias("ratio"),
        *[g[name].cast("bigint").alias(name) for name in ("s2d_pkts", "s2d_bytes", "d2s_pkts", "d2s_bytes", "d2s_gp")],
    )


def timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    g = FT.timing_group()
    return kept_flows(spark, data_dir).select(
        "capture", "seq",
        g["f_avg"].alias("f_avg"), g["f_std"].alias("f_std"),
        g["c2s"]["avg"].alias("c2s_avg"), g["c2s"]["max"].alias("c2s_max"),
        g["s2c"]["avg"].alias("s2c_avg"),
    )


def packet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    g = FT.packet_group()
    return kept_flows(spark, data_dir).select(
        "capture", "seq",
        g["c2s"]["avg"].alias("c2s_avg"), g["c2s"]["std"].alias("c2s_std"),
        g["s2c"]["avg"].alias("s2c_avg"), g["s2c"]["std"].alias("s2c_std"),
        g["bins"].alias("bins"),
    )


def tcp_features(spark: SparkSession, data_dir: str) -> DataFrame:
    g = F.col("tcp")
    names = {
        "win_c2s": g["wins"]["c2s"], "win_s2c": g["wins"]["s2c"],
        "total_ack": g["f_total"]["ack"], "total_psh": g["f_total"]["psh"], "total_syn": g["f_total"]["syn"],
        "s2d_ack": g["f_s2d"]["ack"], "s2d_psh": g["f_s2d"]["psh"], "s2d_syn": g["f_s2d"]["syn"],
        "d2s_ack": g["f_d2s"]["ack"], "d2s_psh": g["f_d2s"]["psh"], "d2s_syn": g["f_d2s"]["syn"],
    }
    grouped = kept_flows(spark, data_dir).select(
        "capture", "seq", FT.is_tcp().alias("is_tcp"), FT.tcp_group().alias("tcp")
    )
    return grouped.select(
        "capture", "seq", "is_tcp", *[c.cast("bigint").alias(name) for name, c in names.items()]
    )


def flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_flows(spark, data_dir).select("capture", "seq", FT.feature_json().alias("features_json"))


def flow_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_flows(spark, data_dir).select(
        "capture", "seq", FT.flow_key().alias("id"), FT.label_proto().alias("proto"), FT.label_cat().alias("cat")
    )


def short_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_flows(spark, data_dir).select("capture", "seq", FT.context_group()["start"].alias("start"))


def sparse_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept bin of each flow, in bin order."""
    bins = FT.packet_group()["bins"]
    return (
        kept_flows(spark, data_dir)
        .filter(F.col("plen_bins.normalized").isNotNull())
        .select("capture", "seq", F.explode(bins).alias("bin", "value"))
    )


# ---------------------------------------------------------------------------
# Line checks of raw extractor files
# ---------------------------------------------------------------------------

def flow_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_lines(spark, data_dir).select(
        "capture", "seq", F.col("parsed").isNotNull().alias("parsed"), F.col("is_object")
    )


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_lines(spark, data_dir).filter(F.col("parsed").isNotNull()).select("capture", "seq")


def _kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = parsed_lines(spark, data_dir)
    return lines.filter(F.col("is_object") & J.has_key(F.col("parsed"), "src_ip"))


def require_src_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept_lines(spark, data_dir).select("capture", "seq")


def require_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _kept_lines(spark, data_dir)
        .filter(J.has_key(F.col("parsed"), "first_seen"))
        .select("capture", "seq")
    )


def flow_key(spark: SparkSession, data_dir: str) -> DataFrame:
    v = F.col("parsed")
    return _kept_lines(spark, data_dir).select(
        "capture", "seq", FT.flow_id_text(J.json_integer_id(v, "flow_id")).alias("id")
    )


def safe_number(spark: SparkSession, data_dir: str) -> DataFrame:
    v = F.col("parsed")
    paths = {
        "first_seen": "first_seen", "duration": "duration",
        "src2dst_bytes": "xfer.src2dst_bytes", "flow_avg": "iat.flow_avg",
    }
    return _kept_lines(spark, data_dir).select(
        "capture", "seq",
        *[F.coalesce(J.json_number(v, path), F.lit(0.0)).alias(name) for name, path in paths.items()],
    )


def safe_string(spark: SparkSession, data_dir: str) -> DataFrame:
    v = F.col("parsed")
    reads = {
        "src_ip": ("src_ip", "0.0.0.0"), "dest_ip": ("dest_ip", "0.0.0.0"), "proto": ("proto", "UNK"),
        "host": ("ndpi.hostname", "none"), "app": ("ndpi.proto", "unknown"), "cat": ("ndpi.category", "unknown"),
    }
    return _kept_lines(spark, data_dir).select(
        "capture", "seq",
        *[F.coalesce(J.json_string(v, path), F.lit(default)).alias(name) for name, (path, default) in reads.items()],
    )


def flow_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flow file, how many lines fail each check the block jobs apply silently."""
    lines = parsed_lines(spark, data_dir)
    v = F.col("parsed")
    parsed = v.isNotNull()
    obj = F.col("is_object")
    src = obj & J.has_key(v, "src_ip")
    has_time = J.has_key(v, "first_seen")
    time_kind = F.schema_of_variant(J.leaf(v, "first_seen"))
    numeric_time = time_kind.isin("BIGINT", "DOUBLE") | time_kind.startswith("DECIMAL")

    def count(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    return lines.groupBy("capture").agg(
        F.count(F.lit(1)).alias("lines"),
        count(~parsed).alias("unparsable"),
        count(parsed & ~obj).alias("not_object"),
        count(obj & ~src).alias("no_src_ip"),
        count(src & ~has_time).alias("no_first_seen"),
        count(src & has_time & ~numeric_time).alias("mistyped_time"),
        count(src).alias("kept_v2"),
        count(src & has_time).alias("kept_v1"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views), as a check of the projections
# ---------------------------------------------------------------------------

_KEPT = "FROM flows WHERE src_ip IS NOT NULL"

NETWORK_FEATURES_SQL = f"""
SELECT capture, seq, src_ip AS src, coalesce(dest_ip, '0.0.0.0') AS dst, coalesce(src_port, 0) AS sp,
       coalesce(dst_port, 0) AS dp, coalesce(proto, 'UNK') AS proto, coalesce(ndpi.encrypted, 0) AS enc
{_KEPT}"""

CONTEXT_FEATURES_SQL = f"""
SELECT capture, seq, coalesce(ndpi.hostname, 'none') AS host, coalesce(first_seen, 0) % 10000 AS start,
       coalesce(duration, 0) AS dur
{_KEPT}"""

VOLUME_FEATURES_SQL = f"""
SELECT capture, seq, coalesce(xfer.data_ratio, 0) AS ratio, coalesce(xfer.src2dst_packets, 0) AS s2d_pkts,
       coalesce(xfer.src2dst_bytes, 0) AS s2d_bytes, coalesce(xfer.dst2src_packets, 0) AS d2s_pkts,
       coalesce(xfer.dst2src_bytes, 0) AS d2s_bytes, coalesce(xfer.dst2src_goodput_bytes, 0) AS d2s_gp
{_KEPT}"""

TIMING_FEATURES_SQL = f"""
SELECT capture, seq, coalesce(iat.flow_avg, 0) AS f_avg, coalesce(iat.flow_stddev, 0) AS f_std,
       coalesce(iat.c_to_s_avg, 0) AS c2s_avg, coalesce(iat.c_to_s_max, 0) AS c2s_max,
       coalesce(iat.s_to_c_avg, 0) AS s2c_avg
{_KEPT}"""

TCP_FEATURES_SQL = f"""
SELECT capture, seq, coalesce(proto = 'TCP', false) AS is_tcp,
       CASE WHEN proto = 'TCP' THEN coalesce(c_to_s_init_win, 0) END AS win_c2s,
       CASE WHEN proto = 'TCP' THEN coalesce(s_to_c_init_win, 0) END AS win_s2c,
       CASE WHEN proto = 'TCP' THEN coalesce(tcp_flags.ack_count, 0) END AS total_ack,
       CASE WHEN proto = 'TCP' THEN coalesce(tcp_flags.psh_count, 0) END AS total_psh,
       CASE WHEN proto = 'TCP' THEN coalesce(tcp_flags.syn_count, 0) END AS total_syn,
       CASE WHEN proto = 'TCP' THEN coalesce(tcp_flags.src2dst_ack_count, 0) END AS s2d_ack,
       CASE WHEN proto = 'TCP' THEN coalesce(tcp_flags.src2dst_psh_count, 0) END AS s2d_psh,
       CASE WHEN proto = 'TCP' THEN coalesce(tcp_flags.src2dst_syn_count, 0) END AS s2d_syn,
       CASE WHEN proto = 'TCP' THEN coalesce(tcp_flags.dst2src_ack_count, 0) END AS d2s_ack,
       CASE WHEN proto = 'TCP' THEN coalesce(tcp_flags.dst2src_psh_count, 0) END AS d2s_psh,
       CASE WHEN proto = 'TCP' THEN coalesce(tcp_flags.dst2src_syn_count, 0) END AS d2s_syn
{_KEPT}"""

FLOW_LABELS_SQL = f"""
SELECT capture, seq, CAST(coalesce(flow_id, 0) AS VARCHAR) AS id, coalesce(ndpi.proto, 'unknown') AS proto,
       coalesce(ndpi.category, 'unknown') AS cat
{_KEPT}"""

SHORT_TIMESTAMP_SQL = f"SELECT capture, seq, coalesce(first_seen, 0) % 10000 AS start {_KEPT}"
