"""Writing named files from executors.

``DataFrameWriter`` cannot choose file names, yet the block and flow-file
exports must use exact names.  Executors therefore write each file under a
temporary name in the target folder and then move it into place, replacing a
same-named file; a retried task simply writes and moves again.  Paths may be
local or any filesystem ``pyarrow.fs`` opens, so the folder can be shared
storage.  A failed write raises and fails the job.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs


def open_filesystem(folder: str):
    """The filesystem of ``folder`` (a path, ``file:/...``, or any URI pyarrow opens) and the path in it."""
    scheme = re.match(r"([A-Za-z][A-Za-z0-9+.-]+):/", folder)
    if scheme is None or scheme[1].lower() == "file":
        path = folder[len(scheme[1]) + 1:] if scheme else folder
        return pafs.LocalFileSystem(), re.sub(r"^/+", "/", path).rstrip("/")
    filesystem, root = pafs.FileSystem.from_uri(folder)
    return filesystem, root.rstrip("/")


def ensure_folder(folder: str) -> None:
    filesystem, root = open_filesystem(folder)
    filesystem.create_dir(root, recursive=True)


def write_text(filesystem, root: str, name: str, parts) -> int:
    """Write ``parts`` (strings) as one UTF-8 file ``root/name`` atomically; returns bytes written."""
    temporary = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
    written = 0
    with filesystem.open_output_stream(temporary) as out:
        for part in parts:
            data = part.encode("utf-8")
            out.write(data)
            written += len(data)
    filesystem.move(temporary, f"{root}/{name}")
    return written


def file_writer(folder: str, name_col: str, text_col: str, keep_cols: list[str]):
    """A ``mapInPandas`` function writing one file per row; yields ``keep_cols`` + ``file_name``."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = open_filesystem(folder)
        for batch in batches:
            for name, text in zip(batch[name_col], batch[text_col]):
                write_text(filesystem, root, name, [text])
            out = batch[keep_cols].copy()
            out["file_name"] = batch[name_col]
            yield out

    return write


def concat_writer(folder: str):
    """A ``mapInPandas`` function joining part files, in order, into one named file per row.

    Input rows: ``capture``, ``file_name`` and ``parts`` (part paths in order).
    The parts stay as they are, so a retried task can join them again.
    """

    def concat(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = open_filesystem(folder)
        for batch in batches:
            for name, parts in zip(batch["file_name"], batch["parts"]):
                temporary = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(temporary) as out:
                    for part in parts:
                        with filesystem.open_input_stream(part) as src:
                            while True:
                                chunk = src.read(1 << 20)
                                if not chunk:
                                    break
                                out.write(chunk)
                filesystem.move(temporary, f"{root}/{name}")
            yield batch[["capture", "file_name"]]

    return concat
