"""Text operators on small, hand-made rows, against brute force where SQL cannot state the result."""

from __future__ import annotations

import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowcut.llm.interpolation import pack_counts, pack_keys, score_texts, unpack_counts, unpack_keys
from flowcut.llm.language import identify_languages
from flowcut.llm.mixing import mix_documents
from flowcut.llm.near_copies import BANDS, ROWS, near_copy_groups
from flowcut.llm.outliers import judge_documents, text_statistics
from flowcut.llm.packing import pack_documents
from flowcut.llm.queries import packed_documents
from flowcut.llm import token_files
from flowcut.llm.token_files import decode_blocks, encode_blocks, read_token_files, text_encoder, write_token_files
from flowcut.session import scratch_path

COLUMNS = "doc_id long, text string, lang string, source string, kept string, bin_id int"


def words(seed: int, count: int) -> list[str]:
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("abcdeghilmnorstu"), random.integers(2, 8))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    """Documents made up for the tests: copies, near copies, odd white space, very long, empty and NULL texts."""
    base = words(1, 200)
    near = [*base[:90], "changed", *base[91:]]
    texts = [
        " ".join(base), " ".join(base).upper(), " ".join(near), " ".join(base[:100] + words(2, 100)), "one two", "One  two", "one",
        "", None, " \n\t ", "a  b\n c <|endoftext|> d ", "é ß 漢字  x", " ".join(words(3, 30_000)), "spam " * 300, " ".join(base),
    ]
    found = [(k, text, "en" if k % 3 else None, "a" if k % 2 else None, "x", 1) for k, text in enumerate(texts)]
    return found + [found[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def test_near_copies_equal_brute_force(docs, rows):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()

    sets = {row[0]: shingles(row[1]) for row in rows}
    group = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.product(sets, sets):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = [tuple(r) for r in near_copy_groups(docs).collect()]
    assert sorted(got) == sorted((r[0], len(sets[r[0]]), group[r[0]], r[0] == group[r[0]]) for r in rows)


def test_corpus_keeps_one_of_texts_four_fifths_alike(spark):
    rows = []
    for k in range(40):
        text = words(k, 200)
        changed = ["changed" if at in (30, 70, 110, 150) else word for at, word in enumerate(text)]
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(changed))]  # 176 of 216 shingles are shared
    kept = corpus_pipeline.one_of_each_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 80, 2))


def test_corpus_stages_leave_other_columns_alone(spark):
    """Columns named like the results of a stage; the texts are made up from two sets of words."""
    rows = [
        (k, " ".join(words(k % 2 + 50, 40)[k % 7:]), ("en", "de")[k % 2], "a", k / 2, "mine", k, k % 3)
        for k in range(60)
    ]
    columns = "doc_id long, text string, lang string, source string, score double, rejected string, epoch long, lang_pred int"
    docs = spark.createDataFrame(rows, columns)
    for stage in (corpus_pipeline.known_language, corpus_pipeline.target_mixture):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        found = {tuple(r) for r in kept.collect()}
        assert found and found <= set(rows)


def test_bands_find_pairs_four_fifths_alike():
    assert (1 - 0.8**ROWS) ** BANDS < 1e-4


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_files_round_trip(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = scratch_path(spark, "test-tokens")
    got = [tuple(r) for r in read_token_files(write_token_files(docs, folder, path, 2), folder).collect()]
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for row in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2], "<u4")
        assert text_encoder(path)(row[1] or "") == ids[:-1].tobytes()
        expected.append((row[0], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(got) == sorted(expected)


def test_frequent_pieces_stay_known(tmp_path, monkeypatch):
    """Beyond the limit a worker forgets late pieces, not the early ones that most texts share."""
    import tokenizers
    from tokenizers import models, pre_tokenizers

    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = tokenizers.Tokenizer(models.BPE(vocab={c: n for n, c in enumerate(letters)}, merges=[]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "letters.json"))
    encoded = []

    class Recorder:
        from_file = staticmethod(lambda path: Recorder())

        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Recorder)
    monkeypatch.setattr(token_files, "CACHED_PIECES", 20)
    encode = text_encoder(str(tmp_path / "letters.json"))
    for k in range(40):
        text = f"often seen rare{k} often"
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert sum("seen" in text for text in encoded) == 1


def test_blocks_of_ids_round_trip():
    random = np.random.default_rng(3)
    ids = np.stack([random.integers(0, 2**top, 1024) for top in (1, 7, 16, 32)] + [np.full(1024, 9)]).astype("<u4")
    ids[1, 5:40] = 2**32 - 1
    blocks = encode_blocks(ids)
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    assert (decode_blocks(b"".join(blocks), starts) == ids).all()


def test_counts_and_hashes_round_trip():
    counts = np.array([0, 1, 254, 255, 256, 10**12])
    assert (unpack_counts(pack_counts(counts)) == counts).all()
    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64))
    assert (unpack_keys(pack_keys(keys)) == keys).all()


def test_scores(docs, rows):
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 4 == 1).collect()}
    tokens = {r[0]: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), "\n"] for r in rows}
    counts = Counter(t for r in rows if r[0] % 4 != 1 for t in tokens[r[0]])
    total, known = sum(counts.values()), len(counts)
    for doc_id, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (known + 1))) for t in own)
        row = got[doc_id]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0


def test_statistics():
    assert text_statistics("a b c d\na b c\n\na b c\n#x $") == (12, 13, 2, 1, 9, 4)
    assert text_statistics(None) == text_statistics(" \n ") == (0, 0, 0, 0, 0, 0)


def test_outliers_are_rejected_and_plain_texts_kept(spark):
    plain = [(k, " ".join(words(k, 120)), "en", "s") for k in range(300)]
    odd = [(1000 + k, " ".join(w + "$$$" for w in words(k, 120)), "en", "s") for k in range(10)]
    judged = judge_documents(spark.createDataFrame(plain + odd + [(5000, None, None, None)], "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(300))


def test_small_groups_are_judged_by_their_language(spark):
    # Documents made up for the test: a common language in small sources, a rare one with long words, one that is junk.
    rows = [(k, " ".join(words(k, 120)), "en", f"s{k % 5}") for k in range(300)]
    rows += [(1000 + k, " ".join(a + b + c for a, b, c in itertools.batched(words(k, 360), 3)), "xx", "s0") for k in range(40)]
    rows += [(2000, " ".join(w * 12 for w in words(7, 120)), "xx", "s0"), (2001, " ".join(w * 4 for w in words(8, 120)), "en", "s0")]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in judged.where("not kept").collect()} == {2000, 2001}


def test_languages(spark):
    # Sentences made up from small vocabularies that stand for two languages.
    one, two = words(1, 60), [w[::-1].replace("a", "ö") + "k" for w in words(2, 60)]
    random = np.random.default_rng(2)
    texts = [(k, " ".join(random.choice((one, two)[k % 2], 40)), ("aa", "bb")[k % 2]) for k in range(120)]
    texts += [(500, None, "aa"), (501, "12 ... 3", "aa"), (502, " ".join(one[:30]), None)]
    rows = identify_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string")).collect()
    assert all(r["lang_pred"] == r["lang"] and not r["rejected"] and 0 <= r["score"] <= 1 for r in rows if r["doc_id"] < 500)
    assert {r["doc_id"]: r["lang_pred"] for r in rows if r["doc_id"] >= 500} == {500: "und", 501: "und", 502: "aa"}


def test_unknown_language_is_rejected_despite_wrong_labels(spark):
    # Texts made up from three vocabularies; the third has no label, and two texts carry the wrong one.
    vocabularies = words(1, 60), [w[::-1].replace("a", "ö") + "k" for w in words(2, 60)], [w.replace("e", "y") + "o" for w in words(3, 60)]
    random = np.random.default_rng(2)
    texts = [(k, " ".join(random.choice(vocabularies[k % 2], 40)), ("aa", "bb")[(k + (k in (0, 5))) % 2]) for k in range(300)]
    texts += [(1000 + k, " ".join(random.choice(vocabularies[2], 40)), None) for k in range(30)]
    rows = identify_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in rows if r["rejected"]} == set(range(1000, 1030))


def test_mixture_meets_weights_and_passes_shortages_on(spark):
    rows = [(k, 10, "x", "en", "s1") for k in range(100)] + [(1000 + k, 10, "x", "en", "s2") for k in range(5)]
    rows += [(2000 + k, 10, "y", None, "s3") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, domain string, lang string, source string")
    mixed = mix_documents(docs, ["domain", "lang", "source"], {"domain": {"x": 1.0, "y": 1.0}}, budget_share=0.4, max_epochs=2)
    sums = {r["source"]: r["sum(n_tokens)"] for r in mixed.groupBy("source").sum("n_tokens").collect()}
    assert sums == {"s1": 510, "s2": 100, "s3": 610}
    assert mixed.count() == mixed.select("doc_id", "epoch").distinct().count()


def test_corpus_repeats_scarce_sources(spark):
    rows = [(k, "one two three", "en", "src0" if k < 10 else "src1") for k in range(210)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = Counter(r["doc_id"] for r in corpus_pipeline.target_mixture(spark, docs, "").collect())
    assert [found[k] for k in range(10)] == [2] * 10
    assert max(found[k] for k in range(10, 210)) == 1


def test_packing_respects_room_and_conflicts(spark):
    random = np.random.default_rng(8)
    rows = [(k, int(random.integers(1, 250)), "hot" if k % 3 == 0 else f"s{k % 7}", k // 4 if k < 40 else None) for k in range(600)]
    rows += [(9000, 0, "s", 1), (9001, None, None, None)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, cluster long"), 100, 3).toPandas()
    tails = packed[packed.n_tokens < 100]
    assert packed.groupby("bin_id").n_tokens.sum().max() <= 100
    assert tails.groupby(["bin_id", "source"]).size().max() <= 3
    assert not tails.dropna(subset="cluster").duplicated(["bin_id", "cluster"]).any()
    assert packed.groupby("doc_id").n_tokens.sum().to_dict() == {r[0]: r[1] for r in rows if r[1]}


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    rows = []
    for k in range(20):
        text = words(k, 60)
        rows += [(4 * k + n, copy, f"s{n}") for n, copy in enumerate([" ".join(text), " ".join(text).upper(), "  ".join(text), " ".join([*text, "more"])])]
    rows += [(900, None, "s"), (901, " ", "s"), (902, "", "s")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    packed = packed_documents(spark, str(tmp_path)).toPandas()
    packed["copies"] = packed.doc_id.where(packed.doc_id >= 900, packed.doc_id // 4).clip(upper=900)
    assert len(packed) == len(rows)
    assert not packed.duplicated(["bin_id", "copies"]).any()


@pytest.mark.parametrize("operator", [near_copy_groups, judge_documents, identify_languages, lambda d: score_texts(d, F.lit(False))])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], COLUMNS)).count() == 0
