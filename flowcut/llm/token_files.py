"""Token ids in binary files: patched frame-of-reference blocks with an index.

A file holds the ids of consecutive documents.  Ids are cut into blocks of
``BLOCK`` ids.  A block stores its smallest id, then the differences to it in the
number of bits that holds ``PERCENTILE`` % of them.  Larger differences keep their
low bits in place and have their high bits in a list of exceptions.

File layout, all numbers little-endian::

    "TIDS1\\n" + 2 zero bytes
    blocks   header (minimum u32, bits u8, 0 u8, exceptions u16), packed differences
             (BLOCK * bits / 8 bytes), exception positions (u16 each) and high bits (u32 each)
    index    start of each block (u64 each), document ids (i64 each), ids per document (u64 each)
    footer   blocks u64, documents u64, ids u64, start of the index u64

The last block is filled up with its first id.  Any id range can be read with the
index and the blocks it covers.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcut.session import materialize
from flowcut.sinks.files import ensure_folder, open_filesystem

MAGIC = b"TIDS1\n\0\0"
BLOCK = 1024
PERCENTILE = 90
#: Blocks coded together; also what a reader holds at once.
BATCH = 256
HEADER = np.dtype([("least", "<u4"), ("bits", "u1"), ("zero", "u1"), ("exceptions", "<u2")])
FOOTER = struct.Struct("<4Q")
#: Pieces that a worker remembers; beyond that it forgets the later half, as frequent ones come early.
CACHED_PIECES = 800_000
#: A space beside other white space: there the cut of a text depends on more than that space.
DOUBLE_SPACE = re.compile(r" (?:(?=\s)|(?<=\s ))")


def _lanes(bits: int) -> Iterator[tuple[int, int, int]]:
    """Where the 64 values of a group lie: word, shift, and the bits that spill into the next word."""
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        yield word, shift, max(0, shift + bits - 64)


def pack_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """Rows of ``BLOCK`` values below ``2**bits`` as rows of packed 64-bit words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T.astype(np.uint64))
    words = np.zeros((bits, lanes.shape[1]), np.uint64)
    for lane, (word, shift, spill) in zip(lanes, _lanes(bits)):
        words[word] |= lane << np.uint64(shift)
        if spill:
            words[word + 1] |= lane >> np.uint64(bits - spill)
    return np.ascontiguousarray(words.T).reshape(len(values), -1)


def unpack_bits(words: np.ndarray, bits: int) -> np.ndarray:
    """The reverse of ``pack_bits``."""
    packed = np.ascontiguousarray(words.reshape(-1, bits).T)
    lanes = np.empty((64, packed.shape[1]), np.uint64)
    for k, (word, shift, spill) in enumerate(_lanes(bits)):
        lanes[k] = packed[word] >> np.uint64(shift)
        if spill:
            lanes[k] |= packed[word + 1] << np.uint64(bits - spill)
    lanes &= np.uint64((1 << bits) - 1)
    return np.ascontiguousarray(lanes.T).reshape(len(words), BLOCK)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """One coded block per row of ``BLOCK`` ids below 2**32."""
    least = ids.min(axis=1)
    differences = (ids - least[:, None]).astype(np.uint64)
    usual = np.partition(differences, BLOCK * PERCENTILE // 100 - 1, axis=1)[:, BLOCK * PERCENTILE // 100 - 1]
    widths = np.maximum(1, np.ceil(np.log2(usual.astype(float) + 1))).astype(int)
    out: list[bytes] = [b""] * len(ids)
    for bits in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == bits)
        own = differences[rows]
        high = own >> np.uint64(bits)
        packed = pack_bits(own & np.uint64((1 << bits) - 1), bits)
        for k, row in enumerate(rows):
            at = np.flatnonzero(high[k])
            header = np.array([(least[row], bits, 0, len(at))], HEADER)
            out[row] = header.tobytes() + packed[k].tobytes() + at.astype("<u2").tobytes() + high[k][at].astype("<u4").tobytes()
    return out


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``starts`` in ``data``, one row per block."""
    headers = [np.frombuffer(data, HEADER, 1, int(s))[0] for s in starts]
    widths = np.array([h["bits"] for h in headers])
    ids = np.empty((len(starts), BLOCK), np.uint64)
    for bits in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == bits)
        size = BLOCK * bits // 64
        ids[rows] = unpack_bits(np.stack([np.frombuffer(data, "<u8", size, int(starts[r]) + HEADER.itemsize) for r in rows]), bits)
        for row in rows:
            count, at = int(headers[row]["exceptions"]), int(starts[row]) + HEADER.itemsize + 8 * size
            places = np.frombuffer(data, "<u2", count, at)
            ids[row, places] += np.frombuffer(data, "<u4", count, at + 2 * count).astype(np.uint64) << np.uint64(bits)
    return (ids + np.array([h["least"] for h in headers], np.uint64)[:, None]).astype("<u4")


class FileWriter:
    """Writes ids of documents to a stream; holds one batch of blocks and the index."""

    def __init__(self, sink):
        self.sink, self.at = sink, sink.write(MAGIC) or len(MAGIC)
        self.held: list[np.ndarray] = []
        self.waiting = self.total = 0
        self.starts: list[int] = []
        self.documents: list[tuple[int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.documents.append((doc_id, len(ids)))
        self.held.append(ids)
        self.waiting += len(ids)
        self.total += len(ids)
        if self.waiting >= BLOCK * BATCH:
            self._flush(self.waiting // BLOCK * BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.held)
        self.held, self.waiting = [ids[count:]], len(ids) - count
        blocks = encode_blocks(ids[:count].reshape(-1, BLOCK))
        for block in blocks:
            self.starts.append(self.at)
            self.at += len(block)
        self.sink.write(b"".join(blocks))

    def close(self) -> None:
        if self.waiting:
            ids = np.concatenate(self.held)
            self.held = [np.append(ids, np.full(-len(ids) % BLOCK, ids[-1], ids.dtype))]
            self._flush(len(self.held[0]))
        index = np.array(self.documents, "<i8").reshape(-1, 2)
        for part in (np.array(self.starts, "<u8"), index[:, 0], index[:, 1]):
            self.sink.write(np.ascontiguousarray(part).tobytes())
        self.sink.write(FOOTER.pack(len(self.starts), len(index), self.total, self.at))
        self.sink.close()


def read_documents(source, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Each document of a file with its ids, in pieces of at most one batch of blocks."""
    blocks, documents, total, index_at = FOOTER.unpack(source.read_at(FOOTER.size, size - FOOTER.size))
    index = source.read_at(size - FOOTER.size - index_at, index_at)
    starts = np.append(np.frombuffer(index, "<u8", blocks), index_at).astype(np.int64)
    doc_ids = np.frombuffer(index, "<i8", documents, 8 * blocks)
    lengths = np.frombuffer(index, "<i8", documents, 8 * (blocks + documents))

    def batches() -> Iterator[np.ndarray]:
        for first in range(0, blocks, BATCH):
            last = min(first + BATCH, blocks)
            data = source.read_at(int(starts[last] - starts[first]), int(starts[first]))
            yield decode_blocks(data, starts[first:last] - starts[first]).reshape(-1)

    stream, held = batches(), np.zeros(0, "<u4")
    for doc_id, length in zip(doc_ids.tolist(), lengths.tolist()):
        pieces = []
        while length:
            if not len(held):
                held = next(stream)
            pieces.append(held[:length])
            held = held[length:]
            length -= len(pieces[-1])
        yield doc_id, pieces


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids (little-endian u32), equal to encoding the text as a whole.

    A byte-level tokenizer never joins characters across a single space between two
    others, so such texts are encoded piece by piece and pieces seen before are
    looked up.  New pieces are encoded together, each after a space: they hold none
    themselves, so the tokens that begin with a space tell the pieces apart.  Other texts
    and tokenizers are encoded as they are.  A worker keeps its encoder for later tasks.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    form = json.loads(tokenizer.to_str())
    splitter = form.get("pre_tokenizer") or {}
    piecewise = splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space") and splitter.get("use_regex", True)
    piecewise = piecewise and form.get("normalizer") is None and form["model"]["type"] == "BPE" and not form.get("truncation")
    added = [token["content"] for token in form.get("added_tokens", [])]
    known: dict[str, bytes] = {}

    def whole(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    spaced = np.zeros(tokenizer.get_vocab_size(with_added_tokens=True) + 1, bool)
    spaced[[number for token, number in tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def learn(pieces: list[str]) -> None:
        """Add pieces to ``known``, each with the ids that it has after a space."""
        data = whole([" " + " ".join(pieces)])[0]
        starts = np.flatnonzero(spaced[np.frombuffer(data, "<u4")]) * 4
        ends = [*starts[1:].tolist(), len(data)]
        known.update(zip(pieces, [data[a:b] for a, b in zip(starts.tolist(), ends)], strict=True))

    def encode(text: str) -> bytes:
        if not piecewise or any(token in text for token in added) or text != text.strip() or DOUBLE_SPACE.search(text):
            return whole([text])[0]
        if len(known) > CACHED_PIECES:
            earlier = dict(islice(known.items(), CACHED_PIECES // 2))
            known.clear()
            known.update(earlier)
        pieces = text.split(" ")
        # No space comes before the first piece, so it has a key of its own: only such keys hold a space.
        first, pieces[0] = pieces[0], f" {pieces[0]}"
        if pieces[0] not in known:
            known[pieces[0]] = whole([first])[0]
        new = set(pieces).difference(known)
        if new:
            learn(list(new))
        return b"".join(map(known.__getitem__, pieces))

    return encode


def _write(folder: str, tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        filesystem, root = open_filesystem(folder)
        encode, end = text_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        writer = None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    part = TaskContext.get().partitionId()
                    name = f"tokens-{part:06d}-{uuid.uuid4().hex}.tids"
                    writer = FileWriter(filesystem.open_output_stream(f"{root}/.{name}.tmp"))
                writer.add(doc_id, np.frombuffer(encode(text.as_py() or "") + end, "<u4"))
        if writer is not None:
            writer.close()
            filesystem.move(f"{root}/.{name}.tmp", f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "ids": [writer.total]})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the token ids of all texts, each followed by ``end_id``, in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` (long, not NULL) and ``text`` (NULL: empty); other
    columns are ignored.  Rows with equal ids follow each other in an order fixed by
    their texts.  The files in ``folder`` continue each other; the result lists them:
    ``part`` (their order), ``file``, ``ids``, ``first_id`` (ids in earlier files).
    An empty table writes no file.  ``tokenizer_file`` must be readable on executors.
    """
    ensure_folder(folder)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = ["doc_id", F.xxhash64("text")]
    files = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_write(folder, tokenizer_file, end_id), "part long, file string, ids long"),
        "token-files",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_id", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                path = f"{root}/{name}"
                with filesystem.open_input_file(path) as source:
                    for doc_id, pieces in read_documents(source, source.size()):
                        count, checksum = 0, 0
                        for piece in pieces:
                            count += len(piece)
                            checksum = zlib.crc32(piece.tobytes(), checksum)
                        rows.append((doc_id, start, count, checksum))
                        start += count
                        if len(rows) >= 10_000:
                            yield _as_batch(rows)
                            rows = []
                if rows:
                    yield _as_batch(rows)

    return read


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document in ``files``: ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``, as read from the files."""
    count = max(1, files.count())
    return files.select("file", "first_id").repartition(count, "file").mapInArrow(
        _read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
