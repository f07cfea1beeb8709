"""Assembling flows from a stream of frames with Structured Streaming.

Frames may arrive in any order and be stamped as late as they like: what a stream has
seen of a flow is an interval of time, and a later frame, or two flows that turn out to be
one, only merges intervals.  The result is that of the batch job, which splits an endpoint
pair where it is silent for longer than the idle timeout.

State is one row per flow, held per capture and bucket of endpoint pairs, so a large
capture is many tasks.  A row whose ``ts_us`` is NULL marks the end of its capture.  All
its buckets then hand over their flows in one micro-batch, where they are numbered by
first stamp and frame; only then is a flow's number certain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from flowcut.operators.assemble import IDLE_TIMEOUT_US, number_flows
from flowcut.session import materialize

#: Groups of endpoint pairs that a capture's state is spread over; fixed for the life of a checkpoint.
BUCKETS = 16
#: Frames of a bucket that are merged at once, so that memory follows its flows and not its frames.
FRAMES_AT_ONCE = 100_000

FLOW_SCHEMA = (
    "capture string, seq bigint, client_ip string, client_port int, server_ip string, server_port int, proto string, "
    "first_seen double, duration double, packets bigint"
)
#: What is known of a flow: its first frame, its last stamp, and how many frames it has.
FIELDS = {
    "proto": "string", "src_ip": "string", "src_port": "int", "dest_ip": "string", "dst_port": "int", "ts_us": "bigint", "pkt_no": "bigint",
    "last_ts": "bigint", "packets": "bigint",
}
ROW_SCHEMA = "capture string, " + ", ".join(f"{name} {kind}" for name, kind in FIELDS.items())
STATE_SCHEMA = ", ".join(f"{name} array<{kind}>" for name, kind in FIELDS.items())


def merge_intervals(rows: pd.DataFrame, idle_us: int) -> pd.DataFrame:
    """Join rows of one endpoint pair that are at most ``idle_us`` apart; a row is a frame or an earlier result."""
    ips = pd.factorize(np.concatenate([rows["src_ip"], rows["dest_ip"]]))[0].reshape(2, -1)
    ports = np.stack([rows["src_port"], rows["dst_port"]])
    # A pair has the same two ends in both directions, so its smaller end comes first.
    turned = (ips[0] > ips[1]) | ((ips[0] == ips[1]) & (ports[0] > ports[1]))
    pair = np.stack([pd.factorize(rows["proto"])[0], *np.where(turned, ips[::-1], ips), *np.where(turned, ports[::-1], ports)])
    order = np.lexsort([rows["pkt_no"], rows["ts_us"], *pair[::-1]])
    rows, pair = rows[list(FIELDS)].iloc[order].reset_index(drop=True), pair[:, order]
    new_pair = np.ones(len(rows), bool)
    new_pair[1:] = (pair[:, 1:] != pair[:, :-1]).any(axis=0)
    seen_until = rows["last_ts"].groupby(new_pair.cumsum()).cummax()
    starts = np.flatnonzero(new_pair | (rows["ts_us"] - seen_until.shift() > idle_us))
    # A flow keeps the fields of its first row, but for its last stamp and its frames.
    return rows.iloc[starts].reset_index(drop=True).assign(
        last_ts=np.maximum.reduceat(rows["last_ts"].to_numpy(), starts), packets=np.add.reduceat(rows["packets"].to_numpy(), starts)
    )


def merge_batches(batches: Iterable[pd.DataFrame], idle_us: int) -> pd.DataFrame:
    """``merge_intervals`` over all batches; it holds no more frames at once than ``FRAMES_AT_ONCE``, or than there are flows."""
    numbers = dict.fromkeys([name for name, kind in FIELDS.items() if kind != "string"], np.int64)
    held, waiting, flows = [pd.DataFrame(columns=list(FIELDS))], 0, 0
    for batch in batches:
        if len(batch):
            held = [*(rows for rows in held if len(rows)), batch[list(FIELDS)].astype(numbers)]
            waiting += len(batch)
        if waiting > max(flows, FRAMES_AT_ONCE):
            held, waiting = [merge_intervals(pd.concat(held, ignore_index=True), idle_us)], 0
            flows = len(held[0])
    return merge_intervals(pd.concat(held, ignore_index=True), idle_us) if waiting else held[0]


def flow_merger(idle_us: int = IDLE_TIMEOUT_US):
    """The state function of one capture and bucket for ``applyInPandasWithState``."""

    def merge(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        ended = False

        def frames() -> Iterator[pd.DataFrame]:
            nonlocal ended
            if state.exists:
                yield pd.DataFrame(dict(zip(FIELDS, map(list, state.get))))
            for batch in batches:
                is_end = batch["ts_us"].isna()
                ended |= bool(is_end.any())
                yield batch[~is_end]

        rows = merge_batches(frames(), idle_us)
        if not ended:
            state.update(tuple(rows[name].tolist() for name in FIELDS))
            return
        if state.exists:
            state.remove()
        if len(rows):
            yield rows.assign(capture=key[0])[["capture", *FIELDS]]

    return merge


def stream_flows(packets: DataFrame, idle_us: int = IDLE_TIMEOUT_US, buckets: int = BUCKETS) -> DataFrame:
    """A streaming DataFrame of the flows of ended captures, not numbered yet."""
    is_end = F.col("ts_us").isNull()
    ports = [F.coalesce(F.col(port).cast("int"), F.lit(0)).alias(port) for port in ("src_port", "dst_port")]
    frames = packets.where(is_end | (F.col("src_ip").isNotNull() & F.col("dest_ip").isNotNull())).select(
        "capture", "proto", "src_ip", "dest_ip", *ports, "ts_us", "pkt_no", F.col("ts_us").alias("last_ts"), F.lit(1).cast("long").alias("packets")
    )
    # Both directions of a pair fall into one bucket; the end of a capture goes to all.
    pair = F.xxhash64("src_ip", "src_port").bitwiseXOR(F.xxhash64("dest_ip", "dst_port")).bitwiseXOR(F.xxhash64("proto"))
    own = F.array(F.pmod(pair, F.lit(buckets)).cast("int"))
    everywhere = F.array(*[F.lit(k) for k in range(buckets)])
    return (
        frames.withColumn("bucket", F.explode(F.when(is_end, everywhere).otherwise(own)))
        .groupBy("capture", "bucket")
        .applyInPandasWithState(flow_merger(idle_us), ROW_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )


def start_flow_stream(packets: DataFrame, table_path: str, checkpoint: str, **options):
    """Add the flows of each ended capture to a Parquet table (see ``read_flow_table``), exactly once across restarts."""
    trigger = options.pop("trigger", {"availableNow": True})

    def add(batch: DataFrame, batch_id: int) -> None:
        ended = materialize(batch, "ended-flows")
        if batch_id and ended.isEmpty():
            return
        flows = number_flows(ended.withColumns({"first_ts_us": F.col("ts_us"), "first_pkt_no": F.col("pkt_no")}))
        flows.select(
            "capture", "seq", F.col("src_ip").alias("client_ip"), F.col("src_port").alias("client_port"), F.col("dest_ip").alias("server_ip"),
            F.col("dst_port").alias("server_port"), "proto", (F.col("ts_us") / F.lit(1e6)).alias("first_seen"),
            ((F.col("last_ts") - F.col("ts_us")) / F.lit(1e6)).alias("duration"), "packets",
        ).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")  # a batch that is repeated replaces itself

    return (
        stream_flows(packets, **options).writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_flow_table(spark, table_path: str) -> DataFrame:
    """The flows that the stream has added so far."""
    return spark.read.schema(f"{FLOW_SCHEMA}, batch_id bigint").parquet(table_path).drop("batch_id")
