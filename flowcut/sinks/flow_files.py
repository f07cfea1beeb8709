"""Flow files in the extractor's format: one JSON-lines file per capture.

Each line is a JSON object of one flow, ending in a newline: ``capture``, ``seq`` and every flow
field, groups nested, absent values left out.  Lines of a capture are written
in ``seq`` order.  Parts of a capture (ranges of ``seq``) are written in
parallel and then joined in order into ``<capture>_ndpiReader.json``, so a
capture holding a large share of all flows is rendered by many tasks and only
copied as bytes by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcut.session import materialize, scratch_path
from flowcut.sinks.files import concat_writer, ensure_folder, open_filesystem

PART_ROWS = 1 << 20
FLOW_FILE_SUFFIX = "_ndpiReader.json"


def flow_lines(flows: DataFrame) -> DataFrame:
    """``(capture, seq, line)``: each flow rendered as one JSON object, absent values omitted."""
    fields = [F.col(c) for c in flows.columns]
    return flows.select("capture", "seq", F.to_json(F.struct(*fields)).alias("line"))


def _part_writer(staging: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = open_filesystem(staging)
        key, stream, path, count = None, None, None, 0
        done = []

        def close():
            if stream is not None:
                stream.close()
                final = path[: -len(".tmp")]
                filesystem.move(path, final)
                done.append((key[0], key[1], final, count))

        for batch in batches:
            for capture, part, line in zip(batch["capture"], batch["part"], batch["line"]):
                if (capture, part) != key:
                    close()
                    key, count = (capture, part), 0
                    path = f"{root}/{uuid.uuid4().hex}-{part}.part.tmp"
                    stream = filesystem.open_output_stream(path)
                stream.write((line + "\n").encode("utf-8"))
                count += 1
            if done:
                yield pd.DataFrame(done, columns=["capture", "part", "path", "lines"])
                done.clear()
        close()
        if done:
            yield pd.DataFrame(done, columns=["capture", "part", "path", "lines"])

    return write


def write_flow_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write one flow file per capture into ``folder``, replacing earlier copies.

    ``lines`` holds ``capture``, ``seq`` and ``line`` (see ``flow_lines``).  The parts
    lie in a new folder of their own under the shared one, which is removed once
    all files are in place.  Returns ``(capture, file_name)`` per file written.
    """
    staging = scratch_path(lines.sparkSession, "flow-parts")
    ensure_folder(folder)
    ensure_folder(staging)
    lines = lines.withColumn("part", F.floor(F.col("seq") / F.lit(PART_ROWS)).cast("bigint"))
    ordered = lines.repartition("capture", "part").sortWithinPartitions("capture", "part", "seq")
    parts = ordered.mapInPandas(
        _part_writer(staging), "capture string, part bigint, path string, lines bigint"
    )
    per_capture = parts.groupBy("capture").agg(
        F.sort_array(F.collect_list(F.struct("part", "path"))).alias("ordered")
    )
    to_join = per_capture.select(
        "capture",
        F.concat("capture", F.lit(FLOW_FILE_SUFFIX)).alias("file_name"),
        F.transform("ordered", lambda p: p["path"]).alias("parts"),
    )
    written = materialize(to_join.mapInPandas(concat_writer(folder), "capture string, file_name string"), "flow-files")
    filesystem, root = open_filesystem(staging)
    filesystem.delete_dir(root)
    return written
