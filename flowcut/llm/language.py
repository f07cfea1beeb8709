"""Language identification with character models, one per language.

Each language has a Kneser-Ney model of order ``ORDER`` over the characters of its
words: counts are discounted, and the freed mass goes to the next lower order,
whose counts are numbers of distinct contexts.  Words are scored apart, padded
with blanks.  All languages share one table per order: sorted hashes of the
character sequences, and beside them a column per language, so one search finds
the numbers of every language.

A text gets the language with the lowest cross-entropy per character.  It is
rejected when even that is higher than the language explains: the limit is
calibrated on labelled texts that were kept out of the counts.  Those that another
language explains better are taken as wrongly labelled and left out, and a high
quantile of the others sets the limit, so single odd texts do not.

The models are fitted on a sample of at most about ``SAMPLE`` labelled texts per
language; that is what bounds their size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowcut.llm.words import MIX

ORDER = 4
SAMPLE = 800
#: Labelled texts above this many characters are left out of the sample, which bounds its bytes.
SAMPLE_CHARS = 200_000
CACHED_WORDS = 300_000
#: Deviations above a language's usual cross-entropy that are never a reason to reject.
LEAST_LIMIT = 6.0
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Models:
    """Per order: sorted sequence hashes with discounted shares, sorted context hashes with freed mass."""

    languages: list[str]
    sequences: list[np.ndarray]
    shares: list[np.ndarray]
    contexts: list[np.ndarray]
    freed: list[np.ndarray]
    alphabet: int
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    noise: np.ndarray | None = None
    limit: np.ndarray | None = None


def letters_of(text: str | None) -> list[str]:
    """Lower-case runs of letters; empty if the text has no letter."""
    words = LETTERS.findall((text or "").lower())
    return words if any(c.isalpha() for word in words for c in word) else []


def _windows(words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Hashes around each predicted character (letters, and the blank after a word).

    Returns, per number of characters from 0 up, the sequences that end with the
    character and the contexts that end before it, and the word of each character.
    """
    pad = " " * (ORDER - 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + ORDER
    chars = np.frombuffer("".join([f"{pad}{w} " for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = chars.astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(words)), lengths)
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = np.flatnonzero(np.arange(len(chars)) - first >= ORDER - 1)

    def backwards(start: int, count: int) -> list[np.ndarray]:
        hashes = [np.zeros(len(at), np.uint64)]
        for back in range(start, start + count):
            mixed = (hashes[-1] ^ chars[at - back]) * MIX
            hashes.append(mixed ^ (mixed >> np.uint64(32)))
        return hashes

    return backwards(0, ORDER), backwards(1, ORDER - 1), owner[at]


def _aligned(keys: list[np.ndarray], values: list[np.ndarray], missing: float) -> tuple[np.ndarray, np.ndarray]:
    every = np.unique(np.concatenate(keys))
    table = np.full((len(every) + 1, len(keys)), missing)
    for column, (own, value) in enumerate(zip(keys, values)):
        table[np.searchsorted(every, own), column] = value
    return every, table


def _found(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``wanted`` in ``sorted_keys``; the position after the last for those that are missing."""
    at = np.searchsorted(sorted_keys, wanted)
    at[at == len(sorted_keys)] = 0
    return np.where(sorted_keys[at] == wanted, at, len(sorted_keys))


def fit_counts(words: dict[str, Counter]) -> Models:
    """Kneser-Ney models from the word counts of each language."""
    tables: list[tuple[list, list, list, list]] = [([], [], [], []) for _ in range(ORDER)]
    alphabet = len({c for counts in words.values() for word in counts for c in word}) + 2
    for counts in words.values():
        types = list(counts)
        hashes, before, owner = _windows(types)
        number = np.fromiter(counts.values(), np.float64, len(types))[owner]
        for order in range(ORDER, 0, -1):
            keys, first, inverse = np.unique(hashes[order], return_index=True, return_inverse=True)
            if order == ORDER:
                count = np.bincount(inverse, weights=number)
            else:  # distinct characters seen before the sequence
                _, longer = np.unique(hashes[order + 1], return_index=True)
                count = np.bincount(inverse[longer], minlength=len(keys)).astype(float)
            contexts, place = np.unique(before[order - 1][first], return_inverse=True)
            total = np.bincount(place, weights=count)
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            left = discount * np.bincount(place) / total
            parts = tables[order - 1]
            for part, value in zip(parts, (keys, (count - discount) / total[place], contexts, left)):
                part.append(value)
    aligned = [(*_aligned(k, s, 0.0), *_aligned(c, f, 1.0)) for k, s, c, f in tables]
    return Models(list(words), *[list(column) for column in zip(*aligned)], alphabet)


def word_costs(models: Models, words: list[str]) -> np.ndarray:
    """Bits that each language needs for each word and the blank after it."""
    hashes, before, owner = _windows(words)
    chance = np.full((len(owner), len(models.languages)), 1 / models.alphabet)
    for k in range(ORDER):
        chance *= models.freed[k][_found(models.contexts[k], before[k])]
        chance += models.shares[k][_found(models.sequences[k], hashes[k + 1])]
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    return np.add.reduceat(-np.log2(chance), starts, axis=0)


class Scorer:
    """Scores texts; costs of words seen before are remembered, up to ``CACHED_WORDS`` of them."""

    def __init__(self, models: Models):
        self.models, self.place, self.costs = models, {}, np.zeros((0, len(models.languages)))

    def score(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray | None]]:
        """Characters and bits per character and language of each text; no bits without a letter."""
        split = [letters_of(text) for text in texts]
        if len(self.place) > CACHED_WORDS:
            self.place, self.costs = {}, self.costs[:0]
        new = [word for word in {word for words in split for word in words} if word not in self.place]
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.costs = np.concatenate([self.costs, *(word_costs(self.models, new[k:k + 20_000]) for k in range(0, len(new), 20_000))])
        for words in split:
            if not words:
                yield 0, None
                continue
            size = sum(map(len, words)) + len(words)
            rows = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
            yield size, self.costs[rows].sum(axis=0) / size


def fit(labelled: list[tuple[str, str]]) -> Models:
    """Fit models on (language, text) pairs; every fifth text calibrates the limits of rejection."""
    counts: dict[str, Counter] = {lang: Counter() for lang in sorted({lang for lang, _ in labelled})}
    for k, (lang, text) in enumerate(labelled):
        if k % 5:
            counts[lang].update(letters_of(text))
    counts = {lang: words for lang, words in counts.items() if words}
    if not counts:
        return Models([], [], [], [], [], 1)
    models = fit_counts(counts)
    size = len(models.languages)
    models.centre, models.spread, models.noise, models.limit = np.zeros(size), np.full(size, 0.3), np.full(size, 4.0), np.full(size, 9.0)
    scored = list(zip(labelled[::5], Scorer(models).score([text for _, text in labelled[::5]])))
    for column, lang in enumerate(models.languages):
        own = np.array([(n, bits[column]) for (label, _), (n, bits) in scored if label == lang and bits is not None and bits.argmin() == column])
        if len(own) < 20:
            models.centre[column] = np.median(own[:, 1]) if len(own) else 4.0
            continue
        models.centre[column] = np.median(own[:, 1])
        models.spread[column] = max(0.3, np.median(np.abs(own[:, 1] - models.centre[column])) * 1.48)
        models.limit[column] = max(LEAST_LIMIT, 1.5 * np.quantile(_excess(models, column, own[:, 0], own[:, 1]), 0.98))
    return models


def _excess(models: Models, column: int, size, bits):
    """How far a cross-entropy lies above the language's own, in deviations of a text of that size."""
    return (bits - models.centre[column]) / np.sqrt(models.spread[column] ** 2 + models.noise[column] / size)


def _predict(models: Models, at: int):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(models)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                languages, scores, rejected = [], [], []
                for size, bits in scorer.score(batch.column(at).to_pylist()) if models.languages else [(0, None)] * batch.num_rows:
                    if bits is None:
                        languages.append("und"), scores.append(0.0), rejected.append(True)
                        continue
                    best = int(bits.argmin())
                    languages.append(models.languages[best])
                    scores.append(float(1 / np.exp2((bits[best] - bits) * min(size, 50)).sum()))
                    rejected.append(bool(_excess(models, best, size, bits[best]) > models.limit[best]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                    [*batch.schema.names, "lang_pred", "score", "rejected"],
                )

    return predict


def sample_labelled(docs: DataFrame, usable: Column) -> list[tuple[str, str]]:
    """About ``SAMPLE`` (language, text) pairs per language, chosen by a hash of the id."""
    rows = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") <= SAMPLE_CHARS))
    share = rows.groupBy("lang").agg((F.lit(float(SAMPLE)) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    # One number per language goes to the texts, so no text is shuffled before most are left out.
    chosen = rows.select("doc_id", "lang", "text").join(F.broadcast(share), "lang").where(drawn)
    return [(r["lang"], r["text"]) for r in chosen.orderBy("doc_id", "text").select("lang", "text").toLocalIterator()]


def identify_languages(docs: DataFrame, usable: Column | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; the models learn from the rows
    where ``usable`` holds and ``lang`` is not NULL, and predict from ``text`` alone.
    ``score`` is the share of the chosen language among all, from 0 to 1.  A text
    without a letter (also NULL) is ``und``, with score 0, and rejected, as is every
    text when no row is labelled.  Columns with the names of the added ones are
    replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    models = fit(sample_labelled(docs, F.lit(True) if usable is None else F.coalesce(usable, F.lit(False))))
    schema = StructType(docs.schema.fields.copy())
    schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return docs.mapInArrow(_predict(models, docs.columns.index("text")), schema)
