"""Quality rules: text statistics and robust multivariate outliers per language and source.

Fixed rules first reject very short and highly repetitive texts.  For the rest,
each (language, source) group gets a minimum-covariance-determinant estimate of
centre and covariance over four transformed statistics, and a document is
rejected when its Mahalanobis distance from its group's centre exceeds
``cutoff``.

The estimate looks for the ``COVERAGE`` share of documents whose covariance has the
smallest determinant.  It starts at the three quartiles and takes concentration
steps from each: keep the documents nearest to the centre, then recompute mean and
covariance from them.  No step raises the determinant; a start ends when it stops
falling, and the smallest one wins.  A step is two grouped aggregates over all
documents, so the size of a group does not matter.  ``FLOORS`` adds a least spread to
each statistic, since most documents of a clean source have no symbol and no
repeated line at all.

Small groups say little about themselves.  So a group's estimate is blended with that
of its language, and a language's with that of all documents, by their numbers of
documents (``PRIOR``).  For the last, word lengths count from the median of each
language and in units of its spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcut.llm.words import hash_windows
from flowcut.session import materialize

COVERAGE = 0.75
#: Makes the covariance of the nearest 75 % of four normal variables that of all of them.
CONSISTENCY = 1.49
#: The broader estimate weighs as much as this many documents.
PRIOR = 200
#: A start ends when the logarithm of its determinant falls by less.
LEAST_FALL = 1e-4
#: Ranks are exact in groups of up to this many documents, and off by this part of the group beyond.
RANKS = 5000
#: Transformed statistics and their least standard deviation.
FLOORS = {"word_length": 0.3, "symbols": 0.03, "line_repeats": 0.15, "word_repeats": 0.15}
PAIRS = [(i, j) for i in range(len(FLOORS)) for j in range(i, len(FLOORS))]
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def text_statistics(text: str | None) -> tuple[int, ...]:
    """``STATISTICS`` of a text; all 0 for NULL.

    Words are runs without the characters 32 and 9 to 13; ``word_chars`` are their
    code points; symbols are ``#*$%&|<>``; lines (cut at line feeds) count when they
    hold a word, as repeated when equal to an earlier one; a repeated word lies in a
    window of three words that occurs at least twice.
    """
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        windows = hash_windows(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 3)
        order = np.argsort(windows, kind="stable")
        equal = windows[order][1:] == windows[order][:-1]
        again = np.zeros(len(windows), bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[k:len(windows) + k] |= again
        repeated = int(covered.sum())
    return (
        len(words),
        len(text) - len(data) + len(data.translate(None, b" \t\n\v\f\r")),
        len(data) - len(data.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
    )


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([text_statistics(t.as_py()) for t in batch.column(3)], np.int64).reshape(-1, len(STATISTICS))
        columns = [batch.column(k) for k in range(3)] + [pa.array(c) for c in np.ascontiguousarray(found.T)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "source", *STATISTICS])


def _estimate_columns() -> list[str]:
    return [f"m{i}" for i in range(len(FLOORS))] + [f"w{i}{j}" for i, j in PAIRS]


def _floored(spread: np.ndarray) -> np.ndarray:
    return spread + np.diag([floor * floor for floor in FLOORS.values()])


def _weights(spread: np.ndarray) -> list[float]:
    """The factors of ``_distance``, from a covariance."""
    inverse = np.linalg.inv(_floored(spread))
    return [inverse[i, j] * (1 if i == j else 2) for i, j in PAIRS]


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre, covariance and its determinant from each group's sums of values and products."""
    for batch in batches:
        rows = []
        for row in batch.to_dict("records"):
            mean = np.array([row[f"s{i}"] for i in range(len(FLOORS))]) / row["n"]
            spread = np.zeros((len(FLOORS), len(FLOORS)))
            for i, j in PAIRS:
                spread[i, j] = spread[j, i] = CONSISTENCY * (row[f"p{i}{j}"] / row["n"] - mean[i] * mean[j])
            log_det = np.linalg.slogdet(_floored(spread))[1]
            rows.append([row["grp"], row["start"], log_det, log_det < row["log_det"] - LEAST_FALL, spread.ravel(), *mean, *_weights(spread)])
        yield pd.DataFrame(rows, columns=["grp", "start", "log_det", "falls", "spread", *_estimate_columns()])


def _distance() -> Column:
    """Squared Mahalanobis distance of a row that carries its group's estimate."""
    off = [F.col(name) - F.col(f"m{i}") for i, name in enumerate(FLOORS)]
    total = F.lit(0.0)
    for i, j in PAIRS:
        total = total + F.col(f"w{i}{j}") * off[i] * off[j]
    return total


def robust_estimates(rows: DataFrame) -> DataFrame:
    """The estimate with the smallest determinant for each group ``grp`` of the statistics in ``FLOORS``.

    Returns ``grp``, the logarithm ``log_det``, the covariance ``spread`` (row by row,
    without ``FLOORS``), the centre ``m0`` to ``m3`` and the factors of the distance.
    """
    names, columns = list(FLOORS), _estimate_columns()
    schema = "grp string, start int, log_det double, falls boolean, spread array<double>, " + ", ".join(f"{c} double" for c in columns)
    quartiles = rows.groupBy("grp").agg(*[F.percentile_approx(name, [0.25, 0.5, 0.75], RANKS).alias(name) for name in names])
    first = [F.col(name)[F.col("start")].cast("double").alias(f"m{i}") for i, name in enumerate(names)]
    for i, j in PAIRS:
        scale = (F.col(names[i])[2] - F.col(names[i])[0]) / 1.35
        first.append((1 / (scale * scale + FLOORS[names[i]] ** 2) if i == j else F.lit(0.0)).alias(f"w{i}{j}"))
    starts = quartiles.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
    going = materialize(starts.select("grp", "start", F.lit(float("inf")).alias("log_det"), *first), "estimates")
    found = []
    while not going.isEmpty():
        going = going.select("grp", "start", "log_det", *columns)
        # Written tables have a known size, so Spark sends them to the rows where they are small.
        limits = rows.join(going, "grp").groupBy("grp", "start").agg(F.percentile_approx(_distance(), COVERAGE, RANKS).alias("limit"))
        limited = materialize(going.join(materialize(limits, "limits"), ["grp", "start"]), "limited-estimates")
        sums = (
            rows.join(limited, "grp")
            .where(_distance() <= F.col("limit") * (1 + 1e-9))
            .groupBy("grp", "start", "log_det")
            .agg(
                F.count(F.lit(1)).alias("n"),
                *[F.sum(name).alias(f"s{i}") for i, name in enumerate(names)],
                *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"p{i}{j}") for i, j in PAIRS],
            )
        )
        found.append(materialize(sums.mapInPandas(_estimates, schema), "estimates"))
        going = found[-1].where("falls")
    if not found:
        return rows.sparkSession.createDataFrame([], schema).drop("start", "falls")
    best = reduce(DataFrame.unionByName, found).groupBy("grp").agg(F.min(F.struct("log_det", "start", "spread", *columns)).alias("best"))
    return best.select("grp", "best.*").drop("start")


def _blend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One estimate per group from its own, its language's and that of all documents."""

    def mixed(n, centre, spread, broad_centre, broad_spread):
        share, off = n / (n + PRIOR), centre - broad_centre
        # The covariance of a mixture also holds the distance between its parts.
        return (
            share * centre + (1 - share) * broad_centre,
            share * spread + (1 - share) * broad_spread + share * (1 - share) * np.outer(off, off),
        )

    for batch in batches:
        rows = []
        for row in batch.to_dict("records"):
            own, language, everything = (
                (np.array(row[f"{level}_centre"]), np.array(row[f"{level}_spread"]).reshape(len(FLOORS), -1))
                for level in ("own", "language", "all")
            )
            # From units of the language's spread back to characters.
            scale = np.array([row["unit"], 1, 1, 1])
            broad = everything[0] * scale + np.array([row["usual"], 0, 0, 0]), everything[1] * np.outer(scale, scale)
            centre, spread = mixed(row["n"], *own, *mixed(row["n_language"], *language, *broad))
            rows.append([row["own"], *centre, *_weights(spread)])
        yield pd.DataFrame(rows, columns=["own", *_estimate_columns()])


def group_estimates(sound: DataFrame) -> DataFrame:
    """Centre and distance factors for each group ``own`` of ``sound`` rows, which also have ``language`` and ``FLOORS``."""
    floor = FLOORS["word_length"]
    quartiles = F.percentile_approx("word_length", [0.25, 0.5, 0.75], RANKS)
    languages = materialize(
        sound.groupBy("language").agg(F.count(F.lit(1)).alias("n_language"), quartiles.alias("q")).select(
            "language", "n_language", F.col("q")[1].alias("usual"),
            (F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.35, F.lit(floor)) / floor).alias("unit"),
        ),
        "languages",
    )
    others = [name for name in FLOORS if name != "word_length"]
    relative = (F.col("word_length") - F.col("usual")) / F.col("unit")
    levels = F.array(
        F.struct(F.col("own").alias("grp"), "word_length"), F.struct(F.col("language").alias("grp"), "word_length"),
        F.struct(F.lit("all").alias("grp"), relative.alias("word_length")),
    )
    members = sound.join(languages, "language").select(F.explode(levels).alias("level"), *others).select("level.*", *others)
    found = materialize(robust_estimates(members), "best-estimates")

    def of(level: str) -> DataFrame:
        centre = F.array(*[f"m{i}" for i in range(len(FLOORS))])
        return found.select(F.col("grp").alias(f"{level}_grp"), centre.alias(f"{level}_centre"), F.col("spread").alias(f"{level}_spread"))

    groups = sound.groupBy("own", "language").agg(F.count(F.lit(1)).alias("n")).join(languages, "language")
    levelled = (
        groups.join(of("own"), F.col("own") == F.col("own_grp"))
        .join(of("language"), F.col("language") == F.col("language_grp"))
        .withColumn("everything", F.lit("all"))
        .join(of("all"), F.col("everything") == F.col("all_grp"))
    )
    return levelled.mapInPandas(_blend, "own string, " + ", ".join(f"{c} double" for c in _estimate_columns()))


def judge_documents(docs: DataFrame, cutoff: float = 8.0) -> DataFrame:
    """Judge every document of ``docs`` by the fixed rules and its distance from its group.

    ``docs`` needs ``doc_id`` (long), ``text``, ``lang`` and ``source``; other columns
    are ignored.  Returns one row per row: ``doc_id``, ``STATISTICS``, ``base_failed``
    (fewer than 50 words, or more than half of the words repeated), ``distance``
    (Mahalanobis distance; NULL if ``base_failed``) and ``kept``.  A NULL text has no
    words and fails.  NULL languages and sources form groups of their own.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col("text").cast("string")
    )
    rows = materialize(
        rows.mapInArrow(_statistics, "doc_id long, lang string, source string, " + ", ".join(f"{s} long" for s in STATISTICS)),
        "statistics",
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = (
        rows.withColumn("base_failed", failed)
        .withColumn("own", F.to_json(F.array("lang", "source")))
        .withColumn("language", F.to_json(F.array("lang")))
        .withColumn("word_length", F.when(~failed, F.col("word_chars") / F.col("n_words")))
        .withColumn("symbols", F.when(~failed, F.log1p(F.col("n_symbols") / F.col("n_words"))))
        .withColumn("line_repeats", F.when(~failed, F.sqrt(F.col("n_dup_lines") / F.col("n_lines"))))
        .withColumn("word_repeats", F.when(~failed, F.sqrt(F.col("n_repeat_words") / F.col("n_words"))))
    )
    estimates = materialize(group_estimates(judged.where("not base_failed")), "group-estimates")
    distance = F.when(~F.col("base_failed"), F.sqrt(F.greatest(_distance(), F.lit(0.0))))
    return (
        judged.join(estimates, "own", "left")
        .withColumn("distance", distance)
        .select("doc_id", *STATISTICS, "base_failed", "distance", F.coalesce(F.col("distance") <= cutoff, F.lit(False)).alias("kept"))
    )
