"""Scoring texts with a bigram model smoothed by deleted interpolation.

The probability of a word after a context mixes the maximum-likelihood estimates
of the bigram and the word with a uniform share.  The mixture depends on how
often the context occurs: contexts fall into buckets by powers of two, and each
bucket has weights of its own, learned by expectation-maximisation on counts of
training texts that were kept out of the estimates ("deleted").  Scores then use
the counts of all training texts.

N-grams are far too many to broadcast, and one row per word would cost more than
the work itself.  So texts are grouped into blocks of about ``BLOCK_WORDS`` words:

1. ``blocks``: words become positions in the block's vocabulary.
2. ``counts``: each block sends its distinct n-grams, with their counts, to shards
   by hash.  A shard adds up what all blocks sent and answers each block.  A very
   frequent n-gram is one entry per block, so no shard runs hot.
3. Answers are stored by block, and blocks read their own, once to learn the
   weights (a histogram of fixed size leaves the executors) and once to score.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcut.llm.groups import runs
from flowcut.llm.words import MIX, hash_words, words_of
from flowcut.session import materialize, scratch_path
from flowcut.sinks.files import open_filesystem

BLOCK_WORDS = 1_000_000
SHARD_NGRAMS = 2_000_000
#: Every eighth training text is deleted from the estimates and teaches the weights.
DELETED = 8
END = np.uint64(xxhash.xxh64_intdigest(b"\n"))
BUCKETS, STEPS_PER_OCTAVE, LOWEST = 40, 4, 60
KEPT, HELD_BACK, UNSEEN = 0, 1, 2
ROLE_TOKENS = {"kept_tokens": KEPT, "back_tokens": HELD_BACK, "unseen_tokens": UNSEEN}


def squeeze(data: bytes) -> bytes:
    return np.array([len(data)], "<u8").tobytes() + pa.compress(data, codec="zstd", asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[8:], int(np.frombuffer(data, "<u8", 1)[0]), codec="zstd", asbytes=True)


def pack_numbers(values: np.ndarray) -> bytes:
    """Non-negative integers, byte by byte: all lowest bytes first, which compresses well when small ones abound."""
    return squeeze(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes())


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(unsqueeze(data), np.uint8).reshape(8, -1).T).view("<i8")[:, 0]


def pack_counts(values: np.ndarray) -> bytes:
    """Counts, most of them small: one byte each, and a list of those from 255 up."""
    large = np.flatnonzero(values >= 255)
    head = np.array([len(large)], "<u8").tobytes() + large.astype("<u8").tobytes() + values[large].astype("<u8").tobytes()
    return squeeze(head + np.minimum(values, 255).astype(np.uint8).tobytes())


def unpack_counts(data: bytes) -> np.ndarray:
    data = unsqueeze(data)
    count = int(np.frombuffer(data, "<u8", 1)[0])
    values = np.frombuffer(data, np.uint8, offset=8 + 16 * count).astype(np.int64)
    values[np.frombuffer(data, "<i8", count, 8)] = np.frombuffer(data, "<i8", count, 8 + 8 * count)
    return values


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit hashes: their low 48 bits, and how many share each of the few high parts."""
    high, counts = np.unique(keys >> np.uint64(48), return_counts=True)
    head = np.array([len(high)], "<u4").tobytes() + high.astype("<u2").tobytes() + counts.astype("<u4").tobytes()
    return head + np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    parts = int(np.frombuffer(data, "<u4", 1)[0])
    high, counts = np.frombuffer(data, "<u2", parts, 4), np.frombuffer(data, "<u4", parts, 4 + 2 * parts)
    low = np.frombuffer(data, np.uint8, offset=4 + 6 * parts).reshape(-1, 6)
    keys = np.zeros((len(low), 8), np.uint8)
    keys[:, :6] = low
    return keys.view("<u8")[:, 0] | np.repeat(high.astype(np.uint64) << np.uint64(48), counts)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[int, int, np.ndarray]] = []
    size = 0

    def block() -> pa.RecordBatch:
        tokens = np.concatenate([t for _, _, t in held])
        vocabulary, places, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # frequent words get small numbers
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        values = {
            "block": [uuid.uuid4().int >> 65],
            "doc_ids": [np.array([d for d, _, _ in held], "<i8").tobytes()],
            "roles": [bytes(r for _, r, _ in held)],
            "lengths": [pack_numbers(np.array([len(t) for _, _, t in held]))],
            "vocabulary": [vocabulary[order].tobytes()],
            "places": [pack_numbers(rank[places])],
            **{name: [sum(len(t) for _, r, t in held if r == role)] for name, role in ROLE_TOKENS.items()},
        }
        return pa.RecordBatch.from_pydict(values)

    for batch in batches:
        ids, roles = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for doc_id, role, text in zip(ids, roles, batch.column(2)):
            held.append((doc_id, role, np.append(hash_words(words_of(text.as_py())), END)))
            size += len(held[-1][2])
            if size >= BLOCK_WORDS:
                yield block()
                held, size = [], 0
    if held:
        yield block()


class Block:
    """The texts of a block as positions in its sorted words and bigrams."""

    def __init__(self, row: dict):
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        self.roles = np.frombuffer(row["roles"], np.uint8)
        self.lengths = unpack_numbers(row["lengths"])
        vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        order = np.argsort(vocabulary)
        self.words, sorted_at = vocabulary[order], np.empty(len(order), np.int64)
        sorted_at[order] = np.arange(len(order))
        self.word_at = sorted_at[unpack_numbers(row["places"])]
        end = np.searchsorted(self.words, END)
        self.context_at = np.append(end, self.word_at[:-1])  # a text starts after the end of another
        mixed = (self.words[self.context_at] ^ (self.words[self.word_at] >> np.uint64(7))) * MIX
        mixed = (mixed ^ (mixed >> np.uint64(32)) ^ self.words[self.word_at]) * MIX
        self.pairs, self.pair_at = np.unique(mixed ^ (mixed >> np.uint64(29)), return_inverse=True)
        self.role_at = np.repeat(self.roles, self.lengths)


def _requests(shift: int):
    """Each block's distinct n-grams and training counts, one row per order and shard."""

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                for order, keys, at in ((1, block.words, block.word_at), (2, block.pairs, block.pair_at)):
                    kept, back = (np.bincount(at[block.role_at == r], minlength=len(keys)) for r in (KEPT, HELD_BACK))
                    shards = (keys >> np.uint64(shift)).astype(np.int64)
                    ends = np.append(np.flatnonzero(np.diff(shards)) + 1, len(keys))
                    rows, start = [], 0
                    for end in ends:
                        part = slice(start, end)
                        rows.append((f"{order}/{shards[start]}", order, int(shards[start]), row["block"], pack_keys(keys[part]), pack_counts(kept[part]), pack_counts(back[part])))
                        start = end
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in zip(*rows)], ["place", "order", "shard", "block", "keys", "kept", "back"]
                    )

    return requests


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Total counts for the n-grams each block asked for; the first row of a shard also counts its distinct ones."""
    for shard in runs(batches, "place"):
        asked = [unpack_keys(k.as_py()) for k in shard.column("keys")]
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        kept, back = (
            np.bincount(at, weights=np.concatenate([unpack_counts(v.as_py()) for v in shard.column(c)]), minlength=len(keys)).astype(np.int64)
            for c in ("kept", "back")
        )
        start = 0
        for k, own in enumerate(asked):
            part = at[start:start + len(own)]
            start += len(own)
            yield pa.RecordBatch.from_arrays(
                [
                    *(shard.column(c).slice(k, 1).combine_chunks() for c in ("block", "order", "shard")),
                    pa.array([pack_counts(kept[part])]), pa.array([pack_counts((kept + back)[part])]),
                    pa.array([int(np.count_nonzero(kept + back)) if k == 0 else 0]),
                ],
                ["block", "order", "shard", "kept", "every", "distinct"],
            )


def _answered(answers: str, row: dict) -> tuple[Block, dict[str, list[np.ndarray]]]:
    """A block and the counts of its words and bigrams, read from the folder of its answers."""
    filesystem, root = open_filesystem(answers)
    files = filesystem.get_file_info(pafs.FileSelector(f"{root}/block={row['block']}"))
    rows = [r for f in files if f.path.endswith(".parquet") for r in pq.read_table(f.path, filesystem=filesystem, partitioning=None).to_pylist()]
    rows.sort(key=lambda r: (r["order"], r["shard"]))
    counts = {c: [np.concatenate([unpack_counts(r[c]) for r in rows if r["order"] == k]).astype(float) for k in (1, 2)] for c in ("kept", "every")}
    return Block(row), counts


def _buckets(context_counts: np.ndarray) -> np.ndarray:
    """0 for unseen contexts, then one bucket per power of two."""
    return np.where(context_counts > 0, np.minimum(np.log2(np.maximum(context_counts, 1)).astype(int) + 1, BUCKETS - 1), 0)


def _steps(shares: np.ndarray) -> np.ndarray:
    """Shares as whole steps on a logarithmic scale; ``LOWEST * STEPS_PER_OCTAVE`` stands for 0."""
    zero = LOWEST * STEPS_PER_OCTAVE
    return np.where(shares > 0, np.minimum(np.round(-np.log2(np.where(shares > 0, shares, 1)) * STEPS_PER_OCTAVE), zero - 1), zero).astype(int)


def _histogram(answers: str, kept_tokens: int):
    """How often the deleted texts meet each bucket and each pair of estimates."""

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, counts = _answered(answers, row)
                words, pairs = counts["kept"]
                own = block.role_at == HELD_BACK
                context, word, pair = words[block.context_at[own]], words[block.word_at[own]], pairs[block.pair_at[own]]
                width = LOWEST * STEPS_PER_OCTAVE + 1
                cells = (_buckets(context) * width + _steps(pair / np.maximum(context, 1))) * width + _steps(word / max(kept_tokens, 1))
                cells, number = np.unique(cells, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(number)], ["cell", "number"])

    return histogram


def learn_weights(cells: np.ndarray, numbers: np.ndarray, uniform: float, rounds: int = 60) -> np.ndarray:
    """Weights of bigram, word and uniform estimates per bucket, by expectation-maximisation."""
    width = LOWEST * STEPS_PER_OCTAVE + 1
    bucket, pair, word = cells // width**2, cells // width % width, cells % width
    pair, word = (np.where(steps < width - 1, 2.0 ** (-steps / STEPS_PER_OCTAVE), 0.0) for steps in (pair, word))
    estimates = np.stack([pair, word, np.full(len(cells), uniform)], axis=1)
    weights = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    for _ in range(rounds):
        parts = weights[bucket] * estimates
        parts *= (numbers / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, weights=part, minlength=BUCKETS) for part in parts.T], axis=1)
        sums = sums + [0.01, 0.1, 0.01]  # keeps every estimate possible, also in buckets that no deleted text meets
        weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0, 1] += weights[0, 0]  # an unseen context has no bigrams
    weights[0, 0] = 0
    return weights


def _scores(answers: str, weights: np.ndarray, train_tokens: int, vocabulary: int):
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, counts = _answered(answers, row)
                words, pairs = counts["every"]
                context, word, pair = words[block.context_at], words[block.word_at], pairs[block.pair_at]
                mix = weights[_buckets(context)]
                chance = mix[:, 0] * pair / np.maximum(context, 1) + mix[:, 1] * word / max(train_tokens, 1) + mix[:, 2] / (vocabulary + 1)
                base = np.log10((words + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))[block.word_at]
                starts = np.cumsum(block.lengths) - block.lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block.doc_ids), pa.array(block.roles == UNSEEN), pa.array(block.lengths),
                        pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)),
                        pa.array(np.full(len(starts), train_tokens)),
                        pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(chance), starts)),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return scores


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs`` with a model of those for which ``held_out`` is false.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Tokens
    are the words (A-Z lowered) and one end per text, so a NULL or blank text has
    one token.  Returns one row per row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under single-word counts with 0.5 added) and ``score`` (under the
    mixture).  Without training texts all tokens share one uniform probability.
    """
    held = F.coalesce(held_out, F.lit(False))
    deleted = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(DELETED)) == 0
    role = F.when(held, UNSEEN).when(deleted, HELD_BACK).otherwise(KEPT)
    rows = docs.select(F.col("doc_id").cast("long"), role.cast("int").alias("role"), F.col("text").cast("string"))
    blocks = materialize(
        rows.mapInArrow(
            _blocks,
            "block long, doc_ids binary, roles binary, lengths binary, vocabulary binary, places binary, "
            "kept_tokens long, back_tokens long, unseen_tokens long",
        ),
        "blocks",
    )
    kept, back, unseen = blocks.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ROLE_TOKENS]).first()
    shards_log2 = max(1, int(np.ceil(np.log2(max(kept + back + unseen, 1) / SHARD_NGRAMS))))
    answers = scratch_path(docs.sparkSession, "answers")
    (
        blocks.mapInArrow(
            _requests(64 - shards_log2), "place string, order long, shard long, block long, keys binary, kept binary, back binary"
        )
        .repartition("place")
        .sortWithinPartitions("place")
        .mapInArrow(_answers, "block long, order long, shard long, kept binary, every binary, distinct long")
        .repartition("block")
        .write.partitionBy("block")
        .parquet(answers)
    )
    known = docs.sparkSession.read.schema("order long, distinct long").parquet(answers)
    vocabulary = known.where("order = 1").agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    cells = (
        blocks.where("back_tokens > 0")
        .mapInArrow(_histogram(answers, kept), "cell long, number long")
        .groupBy("cell")
        .agg(F.sum("number").alias("number"))
        .toPandas()
    )
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["number"].to_numpy(float), 1 / (vocabulary + 1))
    return blocks.mapInArrow(
        _scores(answers, weights, kept + back, vocabulary),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
