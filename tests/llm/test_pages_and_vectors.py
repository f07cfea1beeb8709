"""Page and embedding operators on small, hand-made rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from flowcut.llm.archives import archived_records, read_chunks, write_archives
from flowcut.llm.main_text import extract_main_text
from flowcut.llm.near_vectors import _near_rows, near_vector_groups, unit_vectors
from flowcut.llm.page_blocks import blocks_of
from flowcut.session import scratch_path

# A page made up for the test.
PAGE = """<html><head><title>T</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
<div class="ad">Buy now</div><article><h1>Tea &amp; bread</h1><p>The first  paragraph
tells of bread, and of tea.</p><p>The <b>sec</b>ond one is about something else.</p></article><footer>&copy; site</footer></body></html>"""


def test_blocks_have_paths_and_clean_text():
    assert [b.text for b in blocks_of("<p>a<b>b</b> &lt;c&gt;<br>d<p>e<script>x<p></script><!-- <p>y -->f")] == ["ab <c> d", "ef"]
    assert blocks_of(None) == blocks_of("<p> </p>") == []


@pytest.mark.parametrize(
    "markup",
    ["<svg/>", '<svg class="a > b" />', '<svg-icon name="x"></svg-icon>', "<title-bar>", "<svg><path d='M0'/></svg>", "<svg\n><title>no</title></svg >"],
)
def test_text_after_icons_and_custom_elements_survives(markup):
    assert [b.text for b in blocks_of(f"{markup}<p>first</p>{markup}<p>second</p>")] == ["first", "second"]


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p title=it's>Don't stop here</p><p>b</p>", ["Don't stop here", "b"]),
        ('<p><img alt="5" tall"> a</p><a title="x > y" href=\'>\'>b</a>', ["a", "b"]),
        ("<!--><p>a</p><!---><p>b</p><!-- c --!><p>d</p><!-- <p>no</p>", ["a", "b", "d"]),
        ('<a href="x>a</a><p>b</p>', ["a", "b"]),
        ('<script data-x="</script>">no</script><p>a</p>', ["a"]),
    ],
)
def test_quotes_and_comments_end_where_browsers_end_them(page, texts):
    assert [b.text for b in blocks_of(page)] == texts


def article(k: int, before: str = "", inside: str = "", after: str = "") -> str:
    """A page made up for the test, of ordinary markup."""
    parts = "".join(f"<p>Paragraph {n} of text {k} tells of bread, and at some length of tea.</p>" for n in range(5))
    menu = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>"
    return f"<html><body{before}>{menu}<article><h1>Title {k}</h1>{parts}{inside}</article>{after}<footer>About us</footer></body></html>"


def test_main_text_keeps_the_article_and_no_comments(spark):
    comments = "<section class='comments'><h3>Comments</h3>" + "<div class='comment'><p>A reader found this text long and good.</p></div>" * 3 + "</section>"
    pages = {
        1: {}, 2: {"before": ' class="home has-sidebar menu-open"'}, 3: {"inside": comments}, 4: {"after": comments},
        5: {"after": "<div>© 2024 Example Media. All rights reserved.</div>"},
    }
    rows = [(k, "u", article(k, **pages.get(k, {}))) for k in range(1, 120)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for row in got:
        k = row["page_id"]
        paragraphs = [f"Paragraph {n} of text {k} tells of bread, and at some length of tea." for n in range(5)]
        assert row["text"] == "\n\n".join([f"Title {k}", *paragraphs])


def test_main_text(spark):
    rows = [(k, "u", PAGE.replace("bread", f"bread {k}")) for k in range(60)] + [(100, None, None), (101, "u", "")]
    got = {r["page_id"]: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3]["text"] == (
        "Tea & bread 3\n\nThe first paragraph tells of bread 3, and of tea.\n\nThe second one is about something else."
    )
    assert got[3]["n_chars"] == len(got[3]["text"])
    assert got[100]["text"] == got[101]["text"] == ""


def test_archives_round_trip(spark):
    rows = [(5, "u", "x" * 5000), (2, "u\r\nv", "x" * 5000), (9, None, "é" * 3_000), (1, "u", None), (3, "u", "short"), (4, "u", "short"), (7, "u", "x" * 5000)]
    folder = scratch_path(spark, "test-archives")
    chunks = read_chunks(write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder), folder, 1000)
    data: dict[int, bytes] = {}
    for r in chunks.orderBy("page_id", "chunk_no").collect():
        assert len(r["data"]) <= 1000
        data[r["page_id"]] = data.get(r["page_id"], b"") + bytes(r["data"])
        if r["record_type"] == "response":
            assert r["digest_so_far"] == hashlib.sha256(data[r["page_id"]]).hexdigest()
    owners = {5: 2, 7: 2}
    assert data == {k: b"" if k in owners else (html or "").encode() for k, _, html in rows}
    for r in archived_records(chunks).collect():
        payload = next((html or "").encode() for k, _, html in rows if k == r["page_id"])
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if r["page_id"] in owners else ("response", None))


def test_near_vectors_equal_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((40, 16))
    vectors = [(centres[k % 40] + random.standard_normal(16) * 0.25).tolist() for k in range(400)]
    rows = list(enumerate(vectors)) + [(900 + k, v) for k, v in enumerate([vectors[0], vectors[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1e300] * 16])]
    usable = [k for k, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([np.array(rows[k][1]) / np.abs(rows[k][1]).max() for k in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(usable))
    for _ in usable:
        group = np.where(near, group[None, :], len(usable)).min(axis=1)
    expected = {k: (0, k) for k, _ in rows}
    expected |= {rows[k][0]: (int(near[i].sum()) - 1, rows[usable[group[i]]][0]) for i, k in enumerate(usable)}
    got = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == expected
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_only_vectors_near_an_earlier_one_are_looked_at_singly():
    """Made-up vectors of several blocks: 12 pairs are near, one of them exactly at the limit."""
    random = np.random.default_rng(3)
    rows = random.standard_normal((200, 64))
    rows[150:162] = rows[20:32] + random.standard_normal((12, 64)) * 0.1
    unit = unit_vectors([row.tobytes() for row in rows])
    limit = min((unit[:i] @ unit[i])[i - 130] for i in range(150, 162))
    found = {i: np.flatnonzero(cosines >= limit).tolist() for i, cosines in _near_rows(unit, limit)}
    assert found == {i: [i - 130] for i in range(150, 162)}
    assert not list(_near_rows(unit[:1], limit))
