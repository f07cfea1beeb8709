"""Assembling bidirectional flows from decoded frame headers.

Frames group by capture, transport protocol and the unordered pair of
endpoints (address, port).  Within a group, in ``(ts_us, pkt_no)`` order, a
frame more than the idle timeout after the previous one starts a new flow.
The sender of a flow's first frame is the client.

Plan shape: one long connection can hold a large share of a capture, so an
endpoint pair is never one task.  Frames are shuffled once, by endpoint pair
and time chunk.  Inside a chunk, windows find the idle gaps and the gaps
between frames sent the same way, and the frames are aggregated into
*pieces*: the runs of a chunk between idle gaps.  Only the small piece table
goes on: windows over each pair's pieces decide which pieces continue the
flow of the piece before them (and add the gaps across chunk edges), and the
pieces of a flow are merged.  Counts and sums add up; means and deviations
are merged exactly from each piece's count, mean and sum of squared
deviations.  Flow numbers per capture come from ``with_ordinal``, which never
puts a whole capture into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcut.operators.ordinal import with_ordinal
from flowcut.session import materialize, tasks_for

IDLE_TIMEOUT_US = 30_000_000
# Width of the time chunks an endpoint pair is cut into.  Any width gives the
# same flows; it only sets how finely a long connection is spread over tasks.
PAIR_CHUNK_US = 60_000_000
PAIR = ["capture", "proto", "a_ip", "a_port", "b_ip", "b_port"]
FLOW = PAIR + ["flow_no"]
BIN_COUNT = 48
BIN_WIDTH = 32
FLAG_BITS = {"ack": 16, "psh": 8, "syn": 2}
SIDES = ("a", "b")


def _moments(name: str, value: Column) -> list[Column]:
    """Count, mean and sum of squared deviations of ``value`` (NULLs skipped)."""
    n = F.count(value)
    return [n.alias(f"{name}_n"), F.avg(value).alias(f"{name}_mean"), (F.var_pop(value) * n).alias(f"{name}_m2")]


def with_endpoints(packets: DataFrame, chunk_us: int = PAIR_CHUNK_US) -> DataFrame:
    """Frames that have addresses, with their endpoint pair (``PAIR``), time ``chunk`` and ``is_a`` (sent by the first endpoint).

    The pair's endpoints are ordered by (address text, port); keys stay
    primitive columns so grouping and hashing need no struct comparisons.
    """
    src_port = F.coalesce(F.col("src_port"), F.lit(0)).cast("int")
    dst_port = F.coalesce(F.col("dst_port"), F.lit(0)).cast("int")
    src_first = (F.col("src_ip") < F.col("dest_ip")) | ((F.col("src_ip") == F.col("dest_ip")) & (src_port <= dst_port))
    return (
        packets.filter(F.col("src_ip").isNotNull() & F.col("dest_ip").isNotNull())
        .withColumn("is_a", src_first)
        .withColumn("a_ip", F.when(F.col("is_a"), F.col("src_ip")).otherwise(F.col("dest_ip")))
        .withColumn("a_port", F.when(F.col("is_a"), src_port).otherwise(dst_port))
        .withColumn("b_ip", F.when(F.col("is_a"), F.col("dest_ip")).otherwise(F.col("src_ip")))
        .withColumn("b_port", F.when(F.col("is_a"), dst_port).otherwise(src_port))
        .withColumn("chunk", F.floor(F.col("ts_us") / F.lit(chunk_us)))
    )


def frame_pieces(packets: DataFrame, tasks: int, idle_us: int = IDLE_TIMEOUT_US, chunk_us: int = PAIR_CHUNK_US) -> DataFrame:
    """One row per piece: the frames of one time chunk of a pair between idle gaps.

    ``seg`` numbers the pieces of a chunk from 0 in time order.  Gaps (in
    milliseconds) are those between frames of the same piece; gaps across
    piece edges are added when pieces are stitched into flows.  Side ``a`` is
    the frames sent by the pair's first endpoint, side ``b`` the others.
    The frames are dealt to ``tasks`` tasks.
    """
    frames = with_endpoints(packets, chunk_us).repartition(tasks, *PAIR, "chunk")
    order = ["ts_us", "pkt_no"]
    in_chunk = Window.partitionBy(*PAIR, "chunk").orderBy(*order)
    prev = F.lag("ts_us").over(in_chunk)
    frames = frames.withColumn("_prev", prev).withColumn(
        "_new", F.coalesce((F.col("ts_us") - F.col("_prev")) > F.lit(idle_us), F.lit(False))
    )
    frames = frames.withColumn(
        "seg", F.sum(F.col("_new").cast("bigint")).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("gap_ms", F.when(~F.col("_new"), (F.col("ts_us") - F.col("_prev")) / F.lit(1000.0)))
    # The first frame of a piece, and of each side within it, is known from
    # the windows, so no aggregate has to order frames by a composite key.
    same_way = Window.partitionBy(*PAIR, "chunk", "is_a").orderBy(*order)
    prev_seg = F.lag("seg").over(same_way)
    frames = frames.withColumn(
        "dir_gap_ms",
        F.when(prev_seg == F.col("seg"), (F.col("ts_us") - F.lag("ts_us").over(same_way)) / F.lit(1000.0)),
    ).withColumn("_piece_first", F.col("_prev").isNull() | F.col("_new")).withColumn(
        "_side_first", F.coalesce(prev_seg != F.col("seg"), F.lit(True))
    )

    payload = F.col("payload_len")
    has_payload = F.coalesce(payload > 0, F.lit(False))
    bin_index = F.least(F.lit(BIN_COUNT - 1), F.floor(payload / F.lit(BIN_WIDTH)))
    stats = [
        F.min("ts_us").alias("first_ts"),
        F.max(F.when(F.col("_piece_first"), F.col("pkt_no"))).alias("first_pkt_no"),
        F.max(F.when(F.col("_piece_first"), F.col("is_a"))).alias("first_is_a"),
        F.max("ts_us").alias("last_ts"),
        F.count(F.lit(1)).alias("packets"),
        *_moments("gap", F.col("gap_ms")),
        *[F.count_if(has_payload & (bin_index == i)).alias(f"bin_{i}") for i in range(BIN_COUNT)],
    ]
    for side in SIDES:
        cond = F.col("is_a") if side == "a" else ~F.col("is_a")
        stats += [
            F.count_if(cond).alias(f"{side}_pkts"),
            F.sum(F.when(cond, F.col("wire_len"))).alias(f"{side}_bytes"),
            F.sum(F.when(cond, F.coalesce(payload, F.lit(0)))).alias(f"{side}_payload"),
            *_moments(f"{side}_len", F.when(cond, F.col("wire_len"))),
            F.min(F.when(cond, F.col("ts_us"))).alias(f"{side}_first_ts"),
            F.max(F.when(cond, F.col("ts_us"))).alias(f"{side}_last_ts"),
            F.count(F.when(cond, F.col("dir_gap_ms"))).alias(f"{side}_gap_n"),
            F.sum(F.when(cond, F.col("dir_gap_ms"))).alias(f"{side}_gap_sum"),
            F.max(F.when(cond, F.col("dir_gap_ms"))).alias(f"{side}_gap_max"),
            F.max(F.when(cond & F.col("_side_first"), F.col("tcp_win"))).alias(f"{side}_win"),
        ]
        for flag, bit in FLAG_BITS.items():
            has_flag = F.coalesce((F.col("tcp_flags").bitwiseAND(bit)) != 0, F.lit(False))
            stats.append(F.count_if(cond & has_flag).alias(f"{side}_{flag}"))
    if "file_id" in packets.columns:
        stats.append(F.collect_set("file_id").alias("file_ids"))
    return frames.groupBy(*PAIR, "chunk", "seg").agg(*stats)


def stitch_pieces(pieces: DataFrame, idle_us: int = IDLE_TIMEOUT_US) -> DataFrame:
    """Pieces with ``flow_no`` and the gaps across their leading edge.

    A piece continues the flow of the piece before it (in the pair's time
    order) when it is the first of its chunk and its first frame comes at
    most the timeout after that piece's last frame.  ``edge_gap_ms`` is that
    gap; ``{side}_edge_gap_ms`` is the gap from the piece's first frame sent
    that way to the last frame sent that way in earlier pieces of the flow.
    """
    in_pair = Window.partitionBy(*PAIR).orderBy("chunk", "seg")
    first_ts = F.col("first_ts")
    before = F.lag("last_ts").over(in_pair)
    pieces = pieces.withColumn(
        "_continues",
        (F.col("seg") == 0) & F.coalesce(first_ts - before <= F.lit(idle_us), F.lit(False)),
    ).withColumn("edge_gap_ms", F.when(F.col("_continues"), (first_ts - before) / F.lit(1000.0)))
    pieces = pieces.withColumn(
        "flow_no",
        F.sum(F.when(F.col("_continues"), 0).otherwise(1)).over(in_pair.rowsBetween(Window.unboundedPreceding, 0)),
    )
    earlier_in_flow = Window.partitionBy(*FLOW).orderBy("chunk", "seg").rowsBetween(Window.unboundedPreceding, -1)
    for side in SIDES:
        pieces = pieces.withColumn(
            f"{side}_edge_gap_ms",
            (F.col(f"{side}_first_ts") - F.max(f"{side}_last_ts").over(earlier_in_flow)) / F.lit(1000.0),
        )
    return pieces.drop("_continues")


def merge_pieces(pieces: DataFrame) -> DataFrame:
    """One row of raw per-flow totals from stitched pieces."""
    whole_flow = Window.partitionBy(*FLOW)

    def spread(name: str, extra: Column | None) -> tuple[Column, Column, Column]:
        n, mean, m2 = F.col(f"{name}_n"), F.col(f"{name}_mean"), F.col(f"{name}_m2")
        extra_n = F.lit(0) if extra is None else extra.isNotNull().cast("bigint")
        extra_v = F.lit(0.0) if extra is None else F.coalesce(extra, F.lit(0.0))
        count = n + extra_n
        total = F.coalesce(n * mean, F.lit(0.0)) + extra_v
        flow_mean = F.sum(total).over(whole_flow) / F.sum(count).over(whole_flow)
        squares = F.coalesce(m2 + n * F.pow(mean - flow_mean, 2), F.lit(0.0))
        if extra is not None:
            squares = squares + F.coalesce(F.pow(extra - flow_mean, 2), F.lit(0.0))
        return count, total, squares

    parts = {
        "gap": spread("gap", F.col("edge_gap_ms")),
        "a_len": spread("a_len", None),
        "b_len": spread("b_len", None),
    }
    for name, (count, total, squares) in parts.items():
        pieces = pieces.withColumn(f"_{name}_n", count).withColumn(f"_{name}_s", total).withColumn(f"_{name}_q", squares)

    def summed(c: str) -> Column:
        return F.sum(c).alias(c)

    # Pieces of a pair never share a stamp range, so the first stamp orders them.
    stats = [
        F.min("first_ts").alias("first_ts"),
        F.min_by("first_pkt_no", "first_ts").alias("first_pkt_no"),
        F.min_by("first_is_a", "first_ts").alias("first_is_a"),
        F.max("last_ts").alias("last_ts"),
        summed("packets"),
        *[summed(f"bin_{i}") for i in range(BIN_COUNT)],
    ]
    for name in parts:
        stats += [
            F.sum(f"_{name}_n").alias(f"{name}_n"),
            F.sum(f"_{name}_s").alias(f"{name}_s"),
            F.sum(f"_{name}_q").alias(f"{name}_q"),
        ]
    for side in SIDES:
        edge = F.col(f"{side}_edge_gap_ms")
        stats += [
            summed(f"{side}_pkts"), summed(f"{side}_bytes"), summed(f"{side}_payload"),
            (F.sum(f"{side}_gap_n") + F.count(edge)).alias(f"{side}_gap_n"),
            (F.coalesce(F.sum(f"{side}_gap_sum"), F.lit(0.0)) + F.coalesce(F.sum(edge), F.lit(0.0)))
            .alias(f"{side}_gap_sum"),
            F.greatest(F.max(f"{side}_gap_max"), F.max(edge)).alias(f"{side}_gap_max"),
            F.min_by(f"{side}_win", f"{side}_first_ts").alias(f"{side}_win"),
            *[summed(f"{side}_{flag}") for flag in FLAG_BITS],
        ]
    if "file_ids" in pieces.columns:
        stats.append(F.array_distinct(F.flatten(F.collect_list("file_ids"))).alias("file_ids"))
    return pieces.groupBy(*FLOW).agg(*stats)


def _pick(side_a: str, side_b: str, name: str) -> Column:
    """The out (client) or back value of ``name``: sides are swapped when the client is endpoint b."""
    return F.when(F.col("client_is_a"), F.col(f"{side_a}_{name}")).otherwise(F.col(f"{side_b}_{name}"))


def flow_statistics(flows: DataFrame) -> DataFrame:
    """One row per flow: endpoints, times, volumes, gaps, lengths, bins and TCP counters.

    Directions are named from the client: ``out`` frames are sent by the
    client, ``back`` frames by the server.
    """
    bin_counts = F.array(*[F.col(f"bin_{i}") for i in range(BIN_COUNT)])
    # A column of its own: inside the function over the bins it would be added up again for every bin.
    binned = F.aggregate(bin_counts, F.lit(0).cast("bigint"), lambda acc, c: acc + c)
    agg = flows.withColumn("client_is_a", F.col("first_is_a")).withColumn("binned", binned)

    def out(name):
        return _pick("a", "b", name)

    def back(name):
        return _pick("b", "a", name)

    def mean(n: Column, total: Column) -> Column:
        return F.when(n > 0, total / n)

    def deviation(n: Column, squares: Column) -> Column:
        return F.when(n > 0, F.sqrt(F.greatest(squares, F.lit(0.0)) / n))

    zero = F.lit(0.0)
    out_bytes = F.coalesce(out("bytes"), F.lit(0)).cast("bigint")
    back_bytes = F.coalesce(back("bytes"), F.lit(0)).cast("bigint")
    normalized = F.array_join(
        F.transform(
            bin_counts,
            lambda c: F.when(F.col("binned") > 0, F.floor(F.lit(100) * c / F.col("binned"))).otherwise(F.lit(0))
            .cast("bigint").cast("string"),
        ),
        ",",
    )
    return agg.select(
        *FLOW,
        _pick("a", "b", "ip").alias("client_ip"), _pick("a", "b", "port").alias("client_port"),
        _pick("b", "a", "ip").alias("server_ip"), _pick("b", "a", "port").alias("server_port"),
        F.col("first_ts").alias("first_ts_us"), F.col("last_ts").alias("last_ts_us"), "first_pkt_no",
        (F.col("first_ts") / F.lit(1e6)).alias("first_seen"),
        ((F.col("last_ts") - F.col("first_ts")) / F.lit(1e6)).alias("duration"),
        "packets",
        # Volumes
        out("pkts").cast("bigint").alias("src2dst_packets"),
        out_bytes.alias("src2dst_bytes"),
        back("pkts").cast("bigint").alias("dst2src_packets"),
        back_bytes.alias("dst2src_bytes"),
        F.coalesce(back("payload"), F.lit(0)).cast("bigint").alias("dst2src_goodput_bytes"),
        F.when(out_bytes + back_bytes > 0, (out_bytes - back_bytes) / (out_bytes + back_bytes))
        .otherwise(zero).alias("data_ratio"),
        # Inter-arrival times (ms)
        F.coalesce(mean(F.col("gap_n"), F.col("gap_s")), zero).alias("flow_avg"),
        F.coalesce(deviation(F.col("gap_n"), F.col("gap_q")), zero).alias("flow_stddev"),
        F.coalesce(mean(out("gap_n"), out("gap_sum")), zero).alias("c_to_s_avg"),
        F.coalesce(out("gap_max"), zero).alias("c_to_s_max"),
        F.coalesce(mean(back("gap_n"), back("gap_sum")), zero).alias("s_to_c_avg"),
        # Frame lengths
        F.coalesce(mean(out("len_n"), out("len_s")), zero).alias("len_c_to_s_avg"),
        F.coalesce(deviation(out("len_n"), out("len_q")), zero).alias("len_c_to_s_stddev"),
        F.coalesce(mean(back("len_n"), back("len_s")), zero).alias("len_s_to_c_avg"),
        F.coalesce(deviation(back("len_n"), back("len_q")), zero).alias("len_s_to_c_stddev"),
        normalized.alias("normalized"),
        # TCP counters
        *[(out(flag) + back(flag)).cast("bigint").alias(f"{flag}_count") for flag in FLAG_BITS],
        *[out(flag).cast("bigint").alias(f"src2dst_{flag}_count") for flag in FLAG_BITS],
        *[back(flag).cast("bigint").alias(f"dst2src_{flag}_count") for flag in FLAG_BITS],
        F.coalesce(out("win"), F.lit(0)).cast("bigint").alias("c_to_s_init_win"),
        F.coalesce(back("win"), F.lit(0)).cast("bigint").alias("s_to_c_init_win"),
        *[F.size("file_ids").cast("bigint").alias("files") for name in flows.columns if name == "file_ids"],
    )


def number_flows(flows: DataFrame) -> DataFrame:
    """Add ``seq``: a capture's flows numbered from 0 by (first stamp, first frame)."""
    minute = F.floor(F.col("first_ts_us") / F.lit(60_000_000))
    return with_ordinal(flows, ["capture"], ["first_ts_us", "first_pkt_no"], minute, "seq")


def assemble_flows(
    packets: DataFrame,
    idle_us: int = IDLE_TIMEOUT_US,
    chunk_us: int = PAIR_CHUNK_US,
    columns: Sequence[str] | None = None,
    frame_count: int | None = None,
) -> DataFrame:
    """Flows of decoded frames with ``seq`` and the wanted ``columns`` (default: every per-flow statistic).

    Numbering reads the flows twice (bucket sizes, then the rows), so the
    flows are written once to the shared folder first; the frames are then
    scanned and shuffled only once.  Columns are chosen before that write, so
    only the statistics they need are computed.  Frames with a ``file_id`` give
    flows with ``files``, the number of files their frames came from.

    The number of frames sets the number of tasks, so that a task needs the same
    memory however many frames there are.  They are counted unless ``frame_count``
    tells it, which saves decoding them twice.
    """
    tasks = tasks_for(packets.sparkSession, packets.count() if frame_count is None else frame_count)
    pieces = stitch_pieces(frame_pieces(packets, tasks, idle_us, chunk_us).repartition(tasks, *PAIR), idle_us)
    flows = flow_statistics(merge_pieces(pieces))
    if columns is not None:
        flows = flows.select(*dict.fromkeys(["capture", "first_ts_us", "first_pkt_no", *columns]))
    return number_flows(materialize(flows, "assembled-flows"))


def join_frames_to_flows(packets: DataFrame, flows: DataFrame, chunk_us: int = PAIR_CHUNK_US) -> DataFrame:
    """Frames with the columns of the flow that each belongs to; frames without a flow are left out.

    ``flows`` has ``PAIR``, ``first_ts_us`` and ``last_ts_us``.  Flows of a pair don't
    overlap, and each is joined by the time chunks that it touches, so a long flow
    spreads over many tasks.  As no gap in a flow is as long as a chunk, there are
    never more such chunks than frames.
    """
    chunks = F.sequence(F.floor(F.col("first_ts_us") / F.lit(chunk_us)), F.floor(F.col("last_ts_us") / F.lit(chunk_us)))
    touched = flows.withColumn("chunk", F.explode(chunks))
    return (
        with_endpoints(packets, chunk_us)
        .join(touched, [*PAIR, "chunk"])
        .where("ts_us between first_ts_us and last_ts_us")
        .drop("chunk", "is_a")
    )


def attach_labels(flows: DataFrame, service_labels: DataFrame) -> DataFrame:
    """Label flows from a user's table of services, in place of payload inspection.

    A flow matches the row whose ``dest_ip``, ``dst_port`` and ``proto``
    equal its server address, server port and protocol exactly.  The label
    table is small and fixed; Spark broadcasts it when its measured size is
    under the broadcast threshold and shuffles otherwise.
    """
    labels = service_labels.dropDuplicates(["dest_ip", "dst_port", "proto"]).select(
        F.col("dest_ip").alias("server_ip"),
        F.col("dst_port").cast("int").alias("server_port"),
        "proto",
        F.col("app_proto").alias("label_app_proto"),
        F.col("category").alias("label_category"),
        F.col("hostname").alias("label_hostname"),
        F.col("encrypted").cast("bigint").alias("label_encrypted"),
        F.lit(True).alias("label_matched"),
    )
    return flows.join(labels, ["server_ip", "server_port", "proto"], "left")


def flow_table(labelled: DataFrame) -> DataFrame:
    """Labelled assembled flows in the flow table's shape (what the extractor wrote).

    Groups hold NULL where a value is absent: label fields of unmatched
    services, and the TCP counters of non-TCP flows.
    """
    tcp = F.col("proto") == "TCP"
    return labelled.select(
        "capture", "seq",
        F.col("seq").alias("flow_id"),
        F.col("client_ip").alias("src_ip"),
        F.col("server_ip").alias("dest_ip"),
        F.col("client_port").cast("bigint").alias("src_port"),
        F.col("server_port").cast("bigint").alias("dst_port"),
        "proto", "first_seen", "duration",
        F.when(tcp, F.col("c_to_s_init_win")).otherwise(F.lit(0)).cast("bigint").alias("c_to_s_init_win"),
        F.when(tcp, F.col("s_to_c_init_win")).otherwise(F.lit(0)).cast("bigint").alias("s_to_c_init_win"),
        F.struct(
            F.coalesce(F.col("label_encrypted"), F.lit(0)).cast("bigint").alias("encrypted"),
            F.col("label_hostname").alias("hostname"),
            F.col("label_app_proto").alias("proto"),
            F.col("label_category").alias("category"),
        ).alias("ndpi"),
        F.struct(
            "data_ratio", "src2dst_packets", "src2dst_bytes", "dst2src_packets", "dst2src_bytes",
            "dst2src_goodput_bytes",
        ).alias("xfer"),
        F.struct("flow_avg", "flow_stddev", "c_to_s_avg", "c_to_s_max", "s_to_c_avg").alias("iat"),
        F.struct(
            F.col("len_c_to_s_avg").alias("c_to_s_avg"), F.col("len_c_to_s_stddev").alias("c_to_s_stddev"),
            F.col("len_s_to_c_avg").alias("s_to_c_avg"), F.col("len_s_to_c_stddev").alias("s_to_c_stddev"),
        ).alias("pktlen"),
        F.struct("normalized").alias("plen_bins"),
        F.when(
            tcp,
            F.struct(
                *[f"{flag}_count" for flag in FLAG_BITS],
                *[f"src2dst_{flag}_count" for flag in FLAG_BITS],
                *[f"dst2src_{flag}_count" for flag in FLAG_BITS],
            ),
        ).alias("tcp_flags"),
    )
