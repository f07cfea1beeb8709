"""Queries over decoded frame headers (``packets``) and the user's service labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcut.operators import assemble as A
from flowcut.operators.features import records_from_table
from flowcut.operators.dataset import build_blocks
from flowcut.plans.block_jobs import TIME_60, write_block_table
from flowcut.plans.tables import table
from flowcut.session import materialize, scratch_path
from flowcut.spec import parse_spec

PKT_CHUNK = 1 << 20


SERVICE = ["server_ip", "server_port", "proto"]


def assembled(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """``capture``, ``seq`` and ``columns`` of the flows assembled from ``packets``."""
    return A.assemble_flows(table(spark, data_dir, "packets"), columns=columns).select("capture", "seq", *columns)


def assemble_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["client_ip", "client_port", "server_ip", "server_port", "proto", "first_seen", "duration", "packets"]
    return assembled(spark, data_dir, columns)


def flow_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [
        "src2dst_packets", "src2dst_bytes", "dst2src_packets", "dst2src_bytes", "dst2src_goodput_bytes", "data_ratio",
    ]
    return assembled(spark, data_dir, columns)


def flow_interarrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembled(spark, data_dir, ["flow_avg", "flow_stddev", "c_to_s_avg", "c_to_s_max", "s_to_c_avg"])


def flow_packet_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["c_to_s_avg", "c_to_s_stddev", "s_to_c_avg", "s_to_c_stddev"]
    lengths = assembled(spark, data_dir, [f"len_{name}" for name in names])
    return lengths.withColumnsRenamed({f"len_{name}": name for name in names})


def flow_length_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembled(spark, data_dir, ["normalized"])


def flow_tcp_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = [f"{f}_count" for f in A.FLAG_BITS]
    columns = [
        *flags, *[f"src2dst_{c}" for c in flags], *[f"dst2src_{c}" for c in flags], "c_to_s_init_win", "s_to_c_init_win",
    ]
    return assembled(spark, data_dir, ["proto", *columns]).filter(F.col("proto") == "TCP").drop("proto")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = assembled(spark, data_dir, SERVICE)
    return A.attach_labels(flows, table(spark, data_dir, "service_labels")).select(
        "capture", "seq",
        F.coalesce("label_app_proto", F.lit("unknown")).alias("app_proto"),
        F.coalesce("label_category", F.lit("unknown")).alias("category"),
        F.coalesce("label_hostname", F.lit("none")).alias("hostname"),
        F.coalesce("label_encrypted", F.lit(0)).cast("bigint").alias("encrypted"),
    )


def unlabeled_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server endpoints of assembled flows missing from the label table, with their traffic."""
    flows = assembled(spark, data_dir, [*SERVICE, "packets"])
    labelled = A.attach_labels(flows, table(spark, data_dir, "service_labels"))
    return labelled.filter(F.col("label_matched").isNull()).groupBy(*SERVICE).agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("packets").cast("bigint").alias("packets"),
        F.count_distinct("capture").alias("captures"),
    )


def packets_to_flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow table built from frames and labels, in the extractor's shape."""
    flows = A.assemble_flows(table(spark, data_dir, "packets"))
    return A.flow_table(A.attach_labels(flows, table(spark, data_dir, "service_labels")))


def packets_to_block_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames and labels to one-minute blocks of model input and ground truth."""
    spec = parse_spec(*TIME_60)
    flows = materialize(packets_to_flow_table(spark, data_dir), "packet-flows")
    blocks = build_blocks(records_from_table(flows), spec)
    return write_block_table(blocks, scratch_path(spark, "packet-blocks-time60"))


def service_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    packets = table(spark, data_dir, "packets").filter(F.col("dest_ip").isNotNull())
    return packets.groupBy("dest_ip", "dst_port", "proto").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("wire_len").cast("bigint").alias("wire_bytes"),
        F.count_distinct("src_ip").alias("senders"),
    )


def capture_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames, bytes, first and last stamp per capture, and frames stamped out of order.

    A frame is out of order when an earlier-numbered frame of its capture has
    a later stamp.  The running maximum is split by frame-number chunks (a
    small prefix over chunk maxima plus a window inside each chunk), so a
    capture holding a quarter of all frames still runs as many tasks.
    """
    packets = table(spark, data_dir, "packets").select(
        "capture", "pkt_no", "ts_us", "wire_len",
        F.floor(F.col("pkt_no") / F.lit(PKT_CHUNK)).alias("chunk"),
    )
    chunk_max = packets.groupBy("capture", "chunk").agg(F.max("ts_us").alias("chunk_max"))
    earlier = Window.partitionBy("capture").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunk_max.select("capture", "chunk", F.max("chunk_max").over(earlier).alias("before"))
    lower = Window.partitionBy("capture", "chunk").orderBy("pkt_no").rangeBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.max("ts_us").over(lower), F.col("before"))
    marked = packets.join(before, ["capture", "chunk"]).withColumn(
        "late", F.coalesce(F.col("ts_us") < prior, F.lit(False))
    )
    return marked.groupBy("capture").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("wire_len").cast("bigint").alias("wire_bytes"),
        F.min("ts_us").alias("first_ts_us"),
        F.max("ts_us").alias("last_ts_us"),
        F.count_if("late").alias("out_of_order"),
    )


def approx_distinct_clients(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct source addresses per capture from a HyperLogLog++ sketch (relative error ``rsd``)."""
    packets = table(spark, data_dir, "packets").filter(F.col("src_ip").isNotNull())
    return packets.groupBy("capture").agg(
        F.approx_count_distinct("src_ip", rsd).cast("double").alias("clients_est")
    )


def approx_heavy_servers(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Destination addresses carrying at least ``threshold`` of all wire bytes.

    Byte sums per address are exact: a grouped sum aggregates map-side, so the
    exact answer costs no more shuffle than a sketch would.  The grand total
    is one number computed first.
    """
    packets = table(spark, data_dir, "packets").filter(F.col("dest_ip").isNotNull())
    total = packets.agg(F.sum("wire_len").alias("total")).first()["total"] or 0
    sums = packets.groupBy("dest_ip").agg(F.sum("wire_len").cast("double").alias("est_bytes"))
    if total <= 0:
        return sums.limit(0).withColumn("share", F.lit(0.0))
    return sums.filter(F.col("est_bytes") >= F.lit(threshold * total)).select(
        "dest_ip", "est_bytes", (F.col("est_bytes") / F.lit(float(total))).alias("share")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views), as a check of flow assembly
# ---------------------------------------------------------------------------

# Frames in flows: ``fr`` holds every IP frame with its flow key, ``seq``,
# client endpoint and direction (``out`` when sent by the client).
FRAMES_IN_FLOWS_SQL = """
WITH p AS (
  SELECT capture, pkt_no, ts_us, proto, wire_len, payload_len, tcp_flags, tcp_win,
         {'ip': src_ip, 'port': coalesce(src_port, 0)} AS s_ep,
         {'ip': dest_ip, 'port': coalesce(dst_port, 0)} AS d_ep
  FROM packets WHERE src_ip IS NOT NULL AND dest_ip IS NOT NULL),
g AS (SELECT *, least(s_ep, d_ep) AS ep_a, greatest(s_ep, d_ep) AS ep_b FROM p),
n AS (SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY capture, proto, ep_a, ep_b ORDER BY ts_us, pkt_no) AS gap
      FROM g),
fl AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 30000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY capture, proto, ep_a, ep_b ORDER BY ts_us, pkt_no
                       ROWS UNBOUNDED PRECEDING) AS flow_no
       FROM n),
k AS (SELECT *,
        first_value(s_ep) OVER (PARTITION BY capture, proto, ep_a, ep_b, flow_no ORDER BY ts_us, pkt_no) AS client,
        first_value(ts_us) OVER (PARTITION BY capture, proto, ep_a, ep_b, flow_no ORDER BY ts_us, pkt_no) AS first_ts,
        first_value(pkt_no) OVER (PARTITION BY capture, proto, ep_a, ep_b, flow_no ORDER BY ts_us, pkt_no) AS first_pkt
      FROM fl),
s AS (SELECT capture, proto, ep_a, ep_b, flow_no,
             row_number() OVER (PARTITION BY capture ORDER BY first_ts, first_pkt) - 1 AS seq
      FROM (SELECT DISTINCT capture, proto, ep_a, ep_b, flow_no, first_ts, first_pkt FROM k)),
fr AS (SELECT k.*, s.seq, k.s_ep = k.client AS out,
              CASE WHEN k.client = k.ep_a THEN k.ep_b ELSE k.ep_a END AS server
       FROM k JOIN s USING (capture, proto, ep_a, ep_b, flow_no))
"""

ASSEMBLE_FLOWS_SQL = FRAMES_IN_FLOWS_SQL + """
SELECT capture, seq, any_value(client).ip AS client_ip, any_value(client).port AS client_port,
       any_value(server).ip AS server_ip, any_value(server).port AS server_port, any_value(proto) AS proto,
       min(ts_us) / 1e6 AS first_seen, (max(ts_us) - min(ts_us)) / 1e6 AS duration, count(*) AS packets
FROM fr GROUP BY capture, seq"""

FLOW_VOLUMES_SQL = FRAMES_IN_FLOWS_SQL + """,
v AS (SELECT capture, seq,
        count_if(out) AS src2dst_packets,
        coalesce(sum(CASE WHEN out THEN wire_len END), 0) AS src2dst_bytes,
        count_if(NOT out) AS dst2src_packets,
        coalesce(sum(CASE WHEN NOT out THEN wire_len END), 0) AS dst2src_bytes,
        coalesce(sum(CASE WHEN NOT out THEN coalesce(payload_len, 0) END), 0) AS dst2src_goodput_bytes
      FROM fr GROUP BY capture, seq)
SELECT *, CASE WHEN src2dst_bytes + dst2src_bytes > 0
               THEN (src2dst_bytes - dst2src_bytes) / (src2dst_bytes + dst2src_bytes) ELSE 0 END AS data_ratio
FROM v"""

FLOW_PACKET_LENGTHS_SQL = FRAMES_IN_FLOWS_SQL + """
SELECT capture, seq,
       coalesce(avg(CASE WHEN out THEN wire_len END), 0) AS c_to_s_avg,
       coalesce(stddev_pop(CASE WHEN out THEN wire_len END), 0) AS c_to_s_stddev,
       coalesce(avg(CASE WHEN NOT out THEN wire_len END), 0) AS s_to_c_avg,
       coalesce(stddev_pop(CASE WHEN NOT out THEN wire_len END), 0) AS s_to_c_stddev
FROM fr GROUP BY capture, seq"""

FLOW_INTERARRIVAL_SQL = FRAMES_IN_FLOWS_SQL + """,
gaps AS (SELECT capture, seq, out,
           (ts_us - lag(ts_us) OVER (PARTITION BY capture, seq ORDER BY ts_us, pkt_no)) / 1000.0 AS flow_gap,
           (ts_us - lag(ts_us) OVER (PARTITION BY capture, seq, out ORDER BY ts_us, pkt_no)) / 1000.0 AS dir_gap
         FROM fr)
SELECT capture, seq,
       coalesce(avg(flow_gap), 0) AS flow_avg, coalesce(stddev_pop(flow_gap), 0) AS flow_stddev,
       coalesce(avg(CASE WHEN out THEN dir_gap END), 0) AS c_to_s_avg,
       coalesce(max(CASE WHEN out THEN dir_gap END), 0) AS c_to_s_max,
       coalesce(avg(CASE WHEN NOT out THEN dir_gap END), 0) AS s_to_c_avg
FROM gaps GROUP BY capture, seq"""

FLOW_TCP_STATS_SQL = FRAMES_IN_FLOWS_SQL + """
SELECT capture, seq,
       count_if(coalesce(tcp_flags & 16, 0) <> 0) AS ack_count,
       count_if(coalesce(tcp_flags & 8, 0) <> 0) AS psh_count,
       count_if(coalesce(tcp_flags & 2, 0) <> 0) AS syn_count,
       count_if(out AND coalesce(tcp_flags & 16, 0) <> 0) AS src2dst_ack_count,
       count_if(out AND coalesce(tcp_flags & 8, 0) <> 0) AS src2dst_psh_count,
       count_if(out AND coalesce(tcp_flags & 2, 0) <> 0) AS src2dst_syn_count,
       count_if(NOT out AND coalesce(tcp_flags & 16, 0) <> 0) AS dst2src_ack_count,
       count_if(NOT out AND coalesce(tcp_flags & 8, 0) <> 0) AS dst2src_psh_count,
       count_if(NOT out AND coalesce(tcp_flags & 2, 0) <> 0) AS dst2src_syn_count,
       CAST(coalesce((arg_min({'w': tcp_win}, (ts_us, pkt_no)) FILTER (WHERE out)).w, 0) AS BIGINT)
         AS c_to_s_init_win,
       CAST(coalesce((arg_min({'w': tcp_win}, (ts_us, pkt_no)) FILTER (WHERE NOT out)).w, 0) AS BIGINT)
         AS s_to_c_init_win
FROM fr WHERE proto = 'TCP' GROUP BY capture, seq"""

ATTACH_LABELS_SQL = """
WITH f AS (""" + ASSEMBLE_FLOWS_SQL + """)
SELECT f.capture, f.seq, coalesce(l.app_proto, 'unknown') AS app_proto, coalesce(l.category, 'unknown') AS category,
       coalesce(l.hostname, 'none') AS hostname, CAST(coalesce(l.encrypted, 0) AS BIGINT) AS encrypted
FROM f LEFT JOIN service_labels l
  ON l.dest_ip = f.server_ip AND l.dst_port = f.server_port AND l.proto = f.proto"""

UNLABELED_SERVICES_SQL = """
WITH f AS (""" + ASSEMBLE_FLOWS_SQL + """)
SELECT server_ip, server_port, f.proto, count(*) AS flows, sum(packets) AS packets,
       count(DISTINCT capture) AS captures
FROM f ANTI JOIN service_labels l
  ON l.dest_ip = f.server_ip AND l.dst_port = f.server_port AND l.proto = f.proto
GROUP BY ALL"""

SERVICE_TRAFFIC_TOTALS_SQL = """
SELECT dest_ip, dst_port, proto, count(*) AS frames, sum(wire_len) AS wire_bytes,
       count(DISTINCT src_ip) AS senders
FROM packets WHERE dest_ip IS NOT NULL GROUP BY ALL"""

CAPTURE_TIME_SPAN_SQL = """
WITH p AS (SELECT capture, pkt_no, ts_us, wire_len,
                  max(ts_us) OVER (PARTITION BY capture ORDER BY pkt_no
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
           FROM packets)
SELECT capture, count(*) AS frames, sum(wire_len) AS wire_bytes, min(ts_us) AS first_ts_us,
       max(ts_us) AS last_ts_us, count_if(ts_us < prior) AS out_of_order
FROM p GROUP BY capture"""
