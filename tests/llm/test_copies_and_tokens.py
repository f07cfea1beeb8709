"""Exact copies, fill-in-the-middle texts and token alignment, each against a plain version on made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcut.llm import token_alignment
from flowcut.llm.exact_copies import exact_copy_groups
from flowcut.llm.fuse_filters import build_filter, filter_holds
from flowcut.llm.middle_fill import fill_in_middle, restored_text
from flowcut.llm.token_alignment import aligned_texts, byte_letters, follow_pointers, last_overlapping, piece_bytes

#: The other columns have names that the operators use themselves.
COLUMNS = "doc_id long, text string, keep_id string, n int, load string, block string"
TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the tests: equal up to white space, blank, NULL, with markers, very long, with rare characters."""
    found = [
        "one two three", "one  two\tthree", "onetwothree", "One two three", None, "", " \n\t ", "a", "b",
        "has <P> in it", "ends with <", "S> starts like a marker", "é 漢字 😀 x\x1cy  z", "a  b \n\n c <|endoftext|> d <s> <0x41>",
        "spaced ▁ mark", " leads", "ends ", "word " * 40_000, "x" * 3_000, "日本語" * 2_000,
    ]
    return dict(enumerate(found + ["the same text"] * 40))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, text, "x", 1, "y", "z") for k, text in texts.items()], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("count", [1, 2, 3, 100, 70_000])
def test_filters_hold_all_their_keys_and_few_others(count):
    random = np.random.default_rng(count)
    keys, others = (random.integers(-(2**63), 2**63 - 1, n) for n in (count, 100_000))
    data = build_filter(np.append(keys, keys[:1]))
    assert filter_holds(data, keys).all()
    assert filter_holds(data, others).mean() < 0.006
    if count > 1000:
        assert len(data) < 1.3 * count


@pytest.mark.parametrize("loads", [1, 2, 3])
def test_exact_copies_equal_brute_force_however_loads_are_dealt(docs, texts, loads):
    groups = defaultdict(list)
    for k, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), k))
    wanted = [
        (k, min(rows)[1], len(rows), k == min(rows)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, rows in groups.items()
        for _, k in rows
    ]
    got = exact_copy_groups(docs, load=F.pmod("doc_id", F.lit(loads)), loads=loads)
    assert sorted(map(tuple, got.collect())) == sorted(wanted)


def test_exact_copies_of_repeated_and_missing_ids(spark):
    rows = [(5, "a"), (5, "b"), (5, "a"), (None, "a "), (7, " b")]
    got = exact_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), load=F.coalesce(F.col("doc_id") % 2, F.lit(0)), loads=2)
    found = Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got.collect())
    # The longer text stays, also if it has no id.
    assert found == {(5, None, 3, False): 2, (None, None, 3, True): 1, (5, 7, 2, False): 1, (7, 7, 2, True): 1}


def moved(doc_id: int, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_equal_a_plain_version_and_give_the_text_back(docs, texts):
    found = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(tuple(r)[:6] for r in found) == sorted(moved(k, text or "") for k, text in texts.items())
    assert {r["doc_id"]: r["restored"] for r in found} == {k: text or "" for k, text in texts.items()}
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_pointers_lead_to_the_end_of_each_group():
    # Sides cut 10 bytes after 2, 5, 6, 10 and after 3, 5, 10: groups end at 5 and 10.
    pointers = last_overlapping(np.array([2, 5, 6, 10]), np.array([3, 5, 10]))
    assert pointers.tolist() == [4, 5, 6, 6, 1, 5, 6]
    assert follow_pointers(pointers).tolist() == [5, 5, 6, 6, 5, 5, 6]


def plain_alignment(texts: dict[int, str | None], folder: str) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, TOKENIZERS[0]))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, TOKENIZERS[1]))
    letters, found, totals = byte_letters(), {}, Counter()
    for k, text in texts.items():
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        sides = [bytes(letters[c] for c in first.id_to_token(x)) for x in a], [piece_bytes(second.id_to_piece(x)) for x in b]
        if not text or any(b"".join(side) != (" " + text).encode() for side in sides):
            found[k] = [], [], [], []
            continue
        spans = [[(end - len(t), end) for t, end in zip(side, np.cumsum([len(t) for t in side]).tolist())] for side in sides]
        links, start = [], 0
        for x, (low, high) in zip(a, spans[0]):
            while spans[1][start][1] <= low:
                start += 1
            at = start
            while at < len(b) and spans[1][at][0] < high:
                links.append((x, b[at]))
                at += 1
        cuts = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
        places = [np.searchsorted([end for _, end in side], cuts, "right").tolist() for side in spans]
        groups = [
            ",".join(map(str, a[a0:a1])) + "|" + ",".join(map(str, b[b0:b1]))
            for a0, a1, b0, b1 in zip([0, *places[0]], places[0], [0, *places[1]], places[1])
        ]
        found[k] = a, b, groups, links
        totals.update(links)
    highest = defaultdict(int)
    for (_, b), total in totals.items():
        highest[b] = max(highest[b], total)
    return [
        (
            k, len(a), len(b), len(groups), len(links), sum(totals[x] == highest[x[1]] for x in links), sum(totals[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for k, (a, b, groups, links) in found.items()
    ]


def test_alignment_equals_a_plain_version(docs, texts, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    got, pairs = aligned_texts(docs, *(os.path.join(folder, name) for name in TOKENIZERS))
    wanted = plain_alignment(texts, folder)
    assert sorted(map(tuple, got.collect())) == sorted(wanted)
    assert pairs.agg(F.sum("total")).first()[0] == sum(row[4] for row in wanted)


def test_alignment_handles_a_few_words_at_a_time(monkeypatch):
    pair = token_alignment.TokenizerPair(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in TOKENIZERS))
    texts = ["one two three one", "", "two  four\n five", "two \u2581 spelled otherwise", "six seven eight nine ten eleven", "one"]
    ids = list(range(len(texts)))

    def merged(rows):
        *parts, last = rows
        columns = {name: [value for part in parts for value in part[name]] for name in parts[0]}
        return columns, [own[0].tolist() for own in last.values()], len(parts)

    *whole, parts = merged(token_alignment.align(pair, ids, texts))
    assert parts == 1
    sizes, align_words = [], token_alignment.align_words
    monkeypatch.setattr(token_alignment, "WORDS_AT_ONCE", 4)
    monkeypatch.setattr(token_alignment, "align_words", lambda pair, words: sizes.append(len(words)) or align_words(pair, words))
    *cut, parts = merged(token_alignment.align(pair, ids, texts))
    assert cut == whole and parts > 1
    assert max(sizes) == 4


def test_empty_tables_give_empty_results(no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    assert exact_copy_groups(no_docs, load=F.lit(0), loads=2).count() == 0
    assert fill_in_middle(no_docs).count() == 0
    assert [t.count() for t in aligned_texts(no_docs, *(os.path.join(folder, name) for name in TOKENIZERS))] == [0, 0]
