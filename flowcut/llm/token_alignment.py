"""Token ids of two tokenizers lined up on the bytes they share.

Both tokenizers cut the same bytes, a text with a space before it, at different
places.  Tokens of the two that overlap are *linked*, and where both cut, a *group* of
tokens ends.  Groups are found by pointer jumping: every token points to the
farthest-right token that it overlaps, and following two pointers at once, again and
again, leads every token of a group to the one that ends it.

How often two ids are linked in the whole corpus tells which ids stand for each other.
Texts are handled in blocks of a few megabytes.  A block counts its distinct id pairs,
these counts are added up over all blocks, and only the totals of a block's own pairs
return to it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcut.session import materialize

#: Text per block; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Words of a block that are lined up, or put together to texts, at once: this bounds a task's memory.
WORDS_AT_ONCE = 50_000
#: Neither tokenizer joins characters across a single space between two others.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
SPACE_MARK = "▁"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

BLOCK_SCHEMA = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, "
    "pairs array<long>, counts array<long>"
)
RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: visible Latin-1 characters stand for themselves."""
    visible = [b for b in range(256) if 33 <= b <= 126 or (161 <= b and b != 173)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def piece_bytes(piece: str) -> bytes:
    """The bytes that a piece of the second tokenizer stands for."""
    found = BYTE_PIECE.fullmatch(piece)
    return bytes([int(found[1], 16)]) if found else piece.replace(SPACE_MARK, " ").encode()


def byte_sizes(words: list[str]) -> np.ndarray:
    return pc.binary_length(pa.array(words, pa.string())).to_numpy().astype(np.int64)


class TokenizerPair:
    """Encodes words with both tokenizers and knows the bytes of every id."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True  # their strings are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        letters = byte_letters()
        names = {number: token for token, number in self.a.get_vocab(with_added_tokens=True).items()}
        a_bytes = [bytes(letters.get(c, 0) for c in names.get(k, "")) for k in range(max(names) + 1)]
        self.bytes = [pa.array(a_bytes), pa.array([piece_bytes(self.b.id_to_piece(k)) for k in range(self.b.get_piece_size())])]
        self.sizes = [np.array([len(x.as_py()) for x in table], np.int64) for table in self.bytes]
        # Ids as text with what follows them: more tokens of the same side, or its end.
        ends = ((",", "|"), (",", ";"))
        self.names = pa.array([f"{k}{end}" for table, marks in zip(self.bytes, ends) for end in marks for k in range(len(table))])

    def encode(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both tokenizers, the ids of ``words``, which begin with a space, and how many each word has."""
        # Beside white space, what surrounds a word would change its tokens; all others are encoded in one go.
        alone = [k for k, word in enumerate(words) if word[1:2].isspace() or word[-1].isspace()]
        together = words.copy()
        for k in alone:
            together[k] = ""
        ids = np.array(self.a.encode_batch_fast(["".join(together)], add_special_tokens=False)[0].ids, np.int64)
        ends = np.searchsorted(np.cumsum(self.sizes[0][ids]), np.cumsum(byte_sizes(together)), "right")
        counts = np.diff(ends, prepend=0)
        if alone:
            found = [e.ids for e in self.a.encode_batch_fast([words[k] for k in alone], add_special_tokens=False)]
            counts[alone] = [len(own) for own in found]
            ids = np.insert(ids, np.repeat(ends[alone], counts[alone]), np.fromiter(chain.from_iterable(found), np.int64))
        # The second tokenizer adds the space itself.
        pieces = self.b.encode([word[1:] for word in words], num_threads=1)
        return [(ids, counts), (np.fromiter(chain.from_iterable(pieces), np.int64), np.fromiter(map(len, pieces), np.int64, len(pieces)))]


@lru_cache(maxsize=1)
def tokenizer_pair(byte_file: str, piece_file: str) -> TokenizerPair:
    return TokenizerPair(byte_file, piece_file)


def spell(table: pa.Array, ids: np.ndarray) -> bytes:
    """The bytes that a row of ids stands for."""
    return pc.binary_join(cut_column(table.take(pa.array(ids)), np.array([len(ids)])), b"")[0].as_py()


def last_overlapping(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of both sides (first all of ``a``), the farthest-right token it overlaps.

    Both sides cut the same bytes.  Of two tokens that end together, that of ``b`` counts
    as farther right; it points to itself.
    """
    to_b = np.searchsorted(ends_b, ends_a)
    to_a = np.searchsorted(ends_a, ends_b)
    own = len(ends_a) + np.arange(len(ends_b))
    return np.concatenate([len(ends_a) + to_b, np.where(ends_a[to_a] > ends_b, to_a, own)])


def follow_pointers(pointers: np.ndarray) -> np.ndarray:
    """Where each chain of pointers ends; every step doubles the distance covered."""
    while True:
        further = pointers[pointers]
        if np.array_equal(further, pointers):
            return pointers
        pointers = further


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Where each of the groups with these sizes starts, and where the last one ends."""
    return np.append(0, np.cumsum(counts))


def cut_column(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """``values`` as one list per group with these sizes."""
    return pa.ListArray.from_arrays(pa.array(starts_of(counts).astype(np.int32)), values)


def align_words(pair: TokenizerPair, words: list[str]) -> tuple[np.ndarray, dict[str, np.ndarray], pa.Array, pa.Array, np.ndarray]:
    """Line up the tokens of words that begin with a space, where both tokenizers cut.

    Returns which words both tokenizers spell, the number of tokens, groups and links of
    each, its groups as text, its links as places in the last result, and the id pairs.
    """
    encoded = pair.encode(words)
    spelled = np.ones(len(words), bool)
    sizes, data = byte_sizes(words), "".join(words).encode()
    for table, lengths, (ids, counts) in zip(pair.bytes, pair.sizes, encoded):
        own = np.diff(starts_of(lengths[ids])[starts_of(counts)])
        if not np.array_equal(own, sizes) or spell(table, ids) != data:
            found = cut_column(table.take(pa.array(ids)), counts)
            spelled &= [b"".join(x) == word.encode() for x, word in zip(found.to_pylist(), words)]
    (a, count_a), (b, count_b) = ((ids[np.repeat(spelled, counts)], counts * spelled) for ids, counts in encoded)

    ends_a, ends_b = np.cumsum(pair.sizes[0][a]), np.cumsum(pair.sizes[1][b])
    pointers = last_overlapping(ends_a, ends_b)
    ending = follow_pointers(pointers) - len(a)
    # A group is named by its place among the tokens of b that end one.
    last_b = np.flatnonzero(ending[len(a):] == np.arange(len(b)))
    last_a = np.searchsorted(ends_a, ends_b[last_b])
    group = np.searchsorted(last_b, ending)
    group_a, group_b = group[:len(a)], group[len(a):]
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = a + len(pair.sizes[0]) * (last_a[group_a] == np.arange(len(a)))
    order[np.arange(len(b)) + last_a[group_b] + 1] = (
        b + 2 * len(pair.sizes[0]) + len(pair.sizes[1]) * (last_b[group_b] == np.arange(len(b)))
    )
    names = pc.binary_join(cut_column(pair.names.take(pa.array(order)), count_a + count_b), "")

    first = np.searchsorted(ends_b, ends_a - pair.sizes[0][a], "right")
    linked = pointers[:len(a)] - len(a) - first + 1
    link_a = np.repeat(np.arange(len(a)), linked)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(linked) - linked - first, linked)
    pairs, places = np.unique(a[link_a] << 32 | b[link_b], return_inverse=True)
    numbers = {
        "n_a": count_a,
        "n_b": count_b,
        "n_groups": np.diff(np.searchsorted(last_a, starts_of(count_a))),
        "n_links": np.diff(starts_of(linked)[starts_of(count_a)]),
    }
    return spelled, numbers, names, cut_column(pa.array(places.astype(np.uint32)), numbers["n_links"]), pairs


def align_all_words(pair: TokenizerPair, words: list[str]) -> tuple[np.ndarray, dict[str, np.ndarray], pa.Array, pa.Array, np.ndarray]:
    """What ``align_words`` returns, for any number of words: a part of them at a time."""
    parts = [align_words(pair, words[k:k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)] or [align_words(pair, [])]
    spelled, numbers, names, links, found = zip(*parts)
    pairs, places = np.unique(np.concatenate(found), return_inverse=True)
    places = np.split(places.astype(np.uint32), np.cumsum([len(own) for own in found[:-1]]))
    links = [pa.ListArray.from_arrays(own.offsets, pa.array(at[own.values.to_numpy()])) for own, at in zip(links, places)]
    numbers = {name: np.concatenate([own[name] for own in numbers]) for name in numbers[0]}
    return np.concatenate(spelled), numbers, pa.concat_arrays(names), pa.concat_arrays(links), pairs


def align(pair: TokenizerPair, ids: list[int], texts: list[str]) -> Iterator[dict[str, list]]:
    """Groups and links of texts: columns with one value per text, for some texts at a time.

    The last columns hold one value each: the id pairs of all texts, and how often each is linked.
    Both tokenizers cut between words, so each distinct word is lined up once.
    """
    places: dict[str, int] = defaultdict(count().__next__)  # numbers each new word
    found = [np.fromiter(map(places.__getitem__, WORD_START.split(" " + text) if text else []), np.int64) for text in texts]
    spelled, numbers, names, links, pairs = align_all_words(pair, list(places))
    del places
    totals = np.zeros(len(pairs), np.int64)
    part = np.cumsum([len(own) for own in found]) // WORDS_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for first, last in zip(edges, edges[1:]):
        used, counts = np.concatenate(found[first:last]), np.array([len(own) for own in found[first:last]], np.int64)
        # A text with a word that one tokenizer does not spell has no tokens.
        whole = np.diff(starts_of(~spelled[used])[starts_of(counts)]) == 0
        used, counts = used[np.repeat(whole, counts)], counts * whole
        texts_at = starts_of(counts)
        columns = {name: np.diff(starts_of(values[used])[texts_at]).tolist() for name, values in numbers.items()}

        written = pc.binary_join(cut_column(names.take(pa.array(used)), counts), "")
        columns["groups_sha256"] = [hashlib.sha256(x.as_buffer()[:-1]).hexdigest() if n else "" for x, n in zip(written, columns["n_a"])]
        linked = pc.list_flatten(links.take(pa.array(used))).to_numpy()
        bounds = starts_of(np.array(columns["n_links"], np.int64)).tolist()
        columns["links"] = [linked[x:y].tobytes() for x, y in zip(bounds, bounds[1:])]
        totals += np.bincount(linked, minlength=len(pairs))
        yield {"doc_id": ids[first:last], **columns}
    yield {"pairs": [pairs], "counts": [totals]}


def _align_blocks(byte_file: str, piece_file: str):
    schema = pa.schema(
        [(name, pa.int64()) for name in ("block", "doc_id", "n_a", "n_b", "n_groups", "n_links")]
        + [("groups_sha256", pa.string()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield ids, texts
                    ids, texts, size = [], [], 0
        if ids:
            yield ids, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_file, piece_file)
        for number, (ids, texts) in enumerate(blocks(batches)):
            block = TaskContext.get().partitionId() << 32 | number
            for columns in align(pair, ids, texts):
                size = len(next(iter(columns.values())))
                rows = dict.fromkeys(schema.names, [None] * size) | {"block": [block] * size} | columns
                yield pa.RecordBatch.from_pydict(rows, schema)

    return run


def _score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the totals of each text's links; the totals of a block's pairs come before its texts."""
    block, parts, totals, best = None, [], None, None
    for batch in batches:
        names = batch.schema.names
        blocks = batch.column("block").to_numpy()
        is_text = batch.column("links").is_valid().to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(is_text.view(np.int8)) != 0)) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if blocks[start] != block:
                block, parts, totals = blocks[start], [], None
            if not is_text[start]:
                parts.append([part.column(name).to_numpy(zero_copy_only=False) for name in ("total", "is_best")])
                continue
            if totals is None:
                totals, best = (np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, bool))
                parts = []
            links = [np.frombuffer(x.as_py(), "<u4") for x in part.column("links")]
            scores = {
                "n_best": pa.array([int(np.count_nonzero(best[x])) for x in links], pa.int64()),
                "count_sum": pa.array([int(totals[x].sum()) for x in links], pa.int64()),
            }
            wanted = [field.split()[0] for field in RESULT_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([scores[n] if n in scores else part.column(names.index(n)) for n in wanted], wanted)


def aligned_texts(docs: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """Line up a byte-level tokenizer (``tokenizers`` file, side a) with one by pieces (``sentencepiece`` model, side b).

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Both
    files must be readable on executors.  Returns two tables:

    * one row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``,
      ``n_links``, ``n_best`` (links whose id pair is the most frequent in the corpus for
      its id of b, ties included), ``count_sum`` (the corpus counts of its links) and
      ``groups_sha256`` (of the groups' ids, written as ``a1,a2|b1;a3|b2,b3``);
    * one row per pair of ids that is linked anywhere: ``pair`` (the id of a times 2**32,
      plus that of b), ``total`` and ``is_best``.

    A text that is NULL or empty, or that the ids of one tokenizer don't spell exactly
    (U+2581 becomes a space), has no tokens: zeros, and ``groups_sha256`` is empty.
    Repeated rows count as texts of their own.  Empty tables give empty results.
    """
    blocks = materialize(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_align_blocks(byte_file, piece_file), BLOCK_SCHEMA),
        "aligned-blocks",
    )
    found = blocks.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "x"))
    found = found.select("block", "place", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("n"))
    counts = materialize(found.groupBy("pair").agg(F.sum("n").alias("total")), "pair-counts")
    # One row per id of the second vocabulary.
    id_b = F.col("pair").bitwiseAND(F.lit(2**32 - 1)).alias("id_b")
    highest = counts.groupBy(id_b).agg(F.max("total").alias("highest"))
    pairs = counts.withColumn("id_b", id_b).join(F.broadcast(highest), "id_b").select(
        "pair", "total", (F.col("total") == F.col("highest")).alias("is_best")
    )
    answers = found.select("block", "place", "pair").join(pairs, "pair").select("block", "place", "total", "is_best")
    texts = blocks.where("links is not null").drop("pairs", "counts")
    scored = (
        answers.unionByName(texts, allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", F.col("links").isNotNull(), "place")
        .mapInArrow(_score_blocks, RESULT_SCHEMA)
    )
    # Texts without tokens can leave pairs that nothing links.
    return scored, pairs.where("total > 0")
