"""Flow records, feature groups, labels and their JSON text.

Both inputs, a typed flow table and raw extractor lines, are reduced to one
record shape: ``capture``, ``seq``, the keep flags of both versions, the
blocking time ``t`` and the flow fields with NULL meaning "absent, null or
mistyped".  Everything downstream (features, labels, blocks) reads that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcut.functions import json_values as J
from flowcut.functions.scalars import capture_name, flow_id_text, short_timestamp, sparse_bins

# Leaves of the flow record consumed by the feature and label records, by group.
NDPI_NUMBERS = ("encrypted",)
NDPI_STRINGS = ("hostname", "proto", "category")
XFER_LEAVES = (
    "data_ratio", "src2dst_packets", "src2dst_bytes",
    "dst2src_packets", "dst2src_bytes", "dst2src_goodput_bytes",
)
IAT_LEAVES = ("flow_avg", "flow_stddev", "c_to_s_avg", "c_to_s_max", "s_to_c_avg")
PKTLEN_LEAVES = ("c_to_s_avg", "c_to_s_stddev", "s_to_c_avg", "s_to_c_stddev")
TCP_FLAG_LEAVES = (
    "ack_count", "psh_count", "syn_count",
    "src2dst_ack_count", "src2dst_psh_count", "src2dst_syn_count",
    "dst2src_ack_count", "dst2src_psh_count", "dst2src_syn_count",
)
TOP_STRINGS = ("src_ip", "dest_ip", "proto")
TOP_NUMBERS = ("src_port", "dst_port", "first_seen", "duration", "c_to_s_init_win", "s_to_c_init_win")

RECORD_FIELDS = (
    "flow_id", *TOP_STRINGS, *TOP_NUMBERS, "ndpi", "xfer", "iat", "pktlen", "plen_bins", "tcp_flags",
)


# ---------------------------------------------------------------------------
# The two input forms
# ---------------------------------------------------------------------------

def records_from_table(flows: DataFrame) -> DataFrame:
    """Flow records from a typed flow table (NULL already means absent).

    ``keep`` is the second version's rule (``src_ip`` present), ``keep_v1``
    adds the first version's ``first_seen`` requirement, and ``t`` is the
    blocking time, 0 when absent.
    """
    return flows.select(
        "capture", "seq",
        F.col("src_ip").isNotNull().alias("keep"),
        (F.col("src_ip").isNotNull() & F.col("first_seen").isNotNull()).alias("keep_v1"),
        F.coalesce(F.col("first_seen"), F.lit(0.0)).alias("t"),
        *RECORD_FIELDS,
    )


def _group(parsed: Column, name: str, numbers=(), strings=()) -> Column:
    fields = [J.json_number(parsed, f"{name}.{leaf}").alias(leaf) for leaf in numbers]
    fields += [J.json_string(parsed, f"{name}.{leaf}").alias(leaf) for leaf in strings]
    return F.struct(*fields)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Name the capture of each line and parse it once.

    Input columns ``file_path``, ``line_no``, ``line``; output adds
    ``capture`` (as the catalog names files), ``seq`` (the line number),
    ``parsed`` (variant, NULL when the line is not one JSON value) and
    ``is_object``.
    """
    parsed = J.parse_line(F.col("line"))
    return lines.select(
        capture_name(F.col("file_path")).alias("capture"),
        F.col("file_path"),
        F.col("line_no").alias("seq"),
        F.col("line"),
        parsed.alias("parsed"),
    ).withColumn("is_object", J.is_object(F.col("line"), F.col("parsed")))


def records_from_lines(parsed_lines: DataFrame) -> DataFrame:
    """Flow records from parsed extractor lines.

    A line is kept (second version) when it is a JSON object with the key
    ``src_ip``, whatever its value; the first version also needs the key
    ``first_seen``.  Every leaf is read with a type guard, so a null or
    mistyped value counts as absent.  Numeric leaves stay doubles, as in the
    extractor's output, so fractional values print as they were read.
    """
    v = F.col("parsed")
    keep = F.col("is_object") & J.has_key(v, "src_ip")
    keep_v1 = keep & J.has_key(v, "first_seen")
    first_seen = J.json_number(v, "first_seen")
    bins_present = J.has_key(v, "plen_bins.normalized")
    return parsed_lines.select(
        "capture", "seq",
        keep.alias("keep"),
        keep_v1.alias("keep_v1"),
        F.coalesce(first_seen, F.lit(0.0)).alias("t"),
        J.json_integer_id(v, "flow_id").alias("flow_id"),
        *[J.json_string(v, name).alias(name) for name in TOP_STRINGS],
        *[J.json_number(v, name).alias(name) for name in TOP_NUMBERS],
        _group(v, "ndpi", NDPI_NUMBERS, NDPI_STRINGS).alias("ndpi"),
        _group(v, "xfer", XFER_LEAVES).alias("xfer"),
        _group(v, "iat", IAT_LEAVES).alias("iat"),
        _group(v, "pktlen", PKTLEN_LEAVES).alias("pktlen"),
        # The bins key counts as present whatever its value; a non-string gives no bins.
        F.struct(
            F.when(bins_present, F.coalesce(J.json_string(v, "plen_bins.normalized"), F.lit("")))
            .alias("normalized")
        ).alias("plen_bins"),
        _group(v, "tcp_flags", TCP_FLAG_LEAVES).alias("tcp_flags"),
    )


# ---------------------------------------------------------------------------
# Feature groups
# ---------------------------------------------------------------------------

def _zero(c: Column) -> Column:
    """The value, or 0 when absent (keeping the column's own numeric type)."""
    return F.coalesce(c, F.lit(0))


def network_group() -> Column:
    return F.struct(
        F.coalesce(F.col("src_ip"), F.lit("0.0.0.0")).alias("src"),
        F.coalesce(F.col("dest_ip"), F.lit("0.0.0.0")).alias("dst"),
        _zero(F.col("src_port")).alias("sp"),
        _zero(F.col("dst_port")).alias("dp"),
        F.coalesce(F.col("proto"), F.lit("UNK")).alias("proto"),
        _zero(F.col("ndpi.encrypted")).alias("enc"),
    )


def context_group() -> Column:
    return F.struct(
        F.coalesce(F.col("ndpi.hostname"), F.lit("none")).alias("host"),
        short_timestamp(F.col("first_seen")).alias("start"),
        _zero(F.col("duration")).alias("dur"),
    )


def volume_group() -> Column:
    x = "xfer."
    return F.struct(
        _zero(F.col(x + "data_ratio")).alias("ratio"),
        _zero(F.col(x + "src2dst_packets")).alias("s2d_pkts"),
        _zero(F.col(x + "src2dst_bytes")).alias("s2d_bytes"),
        _zero(F.col(x + "dst2src_packets")).alias("d2s_pkts"),
        _zero(F.col(x + "dst2src_bytes")).alias("d2s_bytes"),
        _zero(F.col(x + "dst2src_goodput_bytes")).alias("d2s_gp"),
    )


def timing_group() -> Column:
    i = "iat."
    return F.struct(
        _zero(F.col(i + "flow_avg")).alias("f_avg"),
        _zero(F.col(i + "flow_stddev")).alias("f_std"),
        F.struct(
            _zero(F.col(i + "c_to_s_avg")).alias("avg"),
            _zero(F.col(i + "c_to_s_max")).alias("max"),
        ).alias("c2s"),
        F.struct(_zero(F.col(i + "s_to_c_avg")).alias("avg")).alias("s2c"),
    )


def packet_group() -> Column:
    p = "pktlen."
    return F.struct(
        F.struct(
            _zero(F.col(p + "c_to_s_avg")).alias("avg"),
            _zero(F.col(p + "c_to_s_stddev")).alias("std"),
        ).alias("c2s"),
        F.struct(
            _zero(F.col(p + "s_to_c_avg")).alias("avg"),
            _zero(F.col(p + "s_to_c_stddev")).alias("std"),
        ).alias("s2c"),
        sparse_bins(F.col("plen_bins.normalized")).alias("bins"),
    )


def is_tcp() -> Column:
    """True only when the transport protocol is exactly "TCP"."""
    return F.coalesce(F.col("proto") == F.lit("TCP"), F.lit(False))


def tcp_group() -> Column:
    f = "tcp_flags."

    def flags(prefix: str) -> Column:
        return F.struct(
            _zero(F.col(f + prefix + "ack_count")).alias("ack"),
            _zero(F.col(f + prefix + "psh_count")).alias("psh"),
            _zero(F.col(f + prefix + "syn_count")).alias("syn"),
        )

    group = F.struct(
        F.struct(
            _zero(F.col("c_to_s_init_win")).alias("c2s"),
            _zero(F.col("s_to_c_init_win")).alias("s2c"),
        ).alias("wins"),
        flags("").alias("f_total"),
        flags("src2dst_").alias("f_s2d"),
        flags("dst2src_").alias("f_d2s"),
    )
    return F.when(is_tcp(), group)


def flow_key() -> Column:
    return flow_id_text(F.col("flow_id"))


def feature_json() -> Column:
    """The feature record as compact JSON text, keys in the record's fixed order.

    ``bins`` is left out when absent, while a non-TCP flow carries an explicit
    ``"tcp":null``; one ``to_json`` cannot do both, so the TCP group is
    appended as text.
    """
    head = F.to_json(
        F.struct(
            flow_key().alias("id"),
            network_group().alias("network"),
            context_group().alias("context"),
            volume_group().alias("volumes"),
            timing_group().alias("timings"),
            packet_group().alias("pkts_stats"),
        )
    )
    tcp = F.coalesce(F.to_json(tcp_group()), F.lit("null"))
    without_close = head.substr(F.lit(1), F.length(head) - 1)
    return F.concat(without_close, F.lit(',"tcp":'), tcp, F.lit("}"))


# ---------------------------------------------------------------------------
# Labels
# ---------------------------------------------------------------------------

def label_proto() -> Column:
    return F.coalesce(F.col("ndpi.proto"), F.lit("unknown"))


def label_cat() -> Column:
    return F.coalesce(F.col("ndpi.category"), F.lit("unknown"))


def truth_entry_json() -> Column:
    """One entry of a block's truth object: ``"<id>":{"proto":..,"cat":..}``."""
    label = F.to_json(F.struct(label_proto().alias("proto"), label_cat().alias("cat")))
    return F.concat(F.lit('"'), flow_key(), F.lit('":'), label)
