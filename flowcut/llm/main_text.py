"""Main text of web pages: a bidirectional LSTM labels the text blocks of each page.

A page is the sequence of its text blocks.  Each block is a vector: hashed names of
the elements and classes around it, hashed words, its length and its share of
linked text.  One LSTM reads the sequence forwards, one backwards, so every block
is judged in the context of the whole page.

The model is trained here, on up to ``SAMPLE`` pages of the input.  Their blocks are
labelled by the names around them where these are plain (``CONTENT``, ``OTHER``).
From the same texts, further training pages are put together with other
containers, menus, notices, adverts, forms, sidebars and reader comments, also
ones whose containers have no telling name, so that the model must use what
surrounds a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcut.llm.page_blocks import Block, blocks_of

SAMPLE = 300
#: Pages above this many characters are left out of the sample, which bounds its bytes.
SAMPLE_CHARS = 100_000
PATHS, WORDS, HIDDEN = 160, 32, 16
FEATURES = PATHS + WORDS + 4
#: Containers of main text, and of everything else, as element names and ``.class`` words.
CONTENT = frozenset("article main .article .content .post .entry .story .text .body".split())
OTHER = frozenset(
    "nav header footer aside form button select menu dialog .ad .ads .advert .advertisement .sponsor .sponsored .banner .sidebar "
    ".menu .nav .navigation .navbar .breadcrumb .breadcrumbs .header .footer .cookie .cookies .consent .notice .alert .popup .modal "
    ".comment .comments .reply .disqus .share .social .related .recommended .newsletter .subscribe .signup .login .search .promo "
    ".widget .copyright .pagination .tags".split()
)
CONTENT_PATHS = ["article p", "main article p", "main p", "div .content p", "div .post .content div p", "section .story p", "div .entry .content p", "div p", "div div p"]
BEFORE_PATHS = [
    "nav ul li a", "header div", "header nav ul li a", "div .cookie .notice p", "div .notice p", "div .ad", "div .banner", "ul .menu li a",
    "div .breadcrumb a", "form .search label", "div .header ul li a", "div ul li a", "div .alert p",
]
AFTER_PATHS = [
    "footer p", "footer div", "footer", "aside p", "aside .sidebar ul li a", "div .sidebar div p", "section .comments div .comment p", "div .comments ol li p",
    "div .related ul li a", "div .share a", "form p", "form label", "div .newsletter form p", "div .ad", "div .footer p", "div .copyright", "div ul li a",
]
INSIDE_PATHS = ["div .ad", "aside p", "aside .ad p", "div .share a", "form .newsletter p", "div .notice p", "figure .ad"]
#: Reader comments that lie in the container of the main text.
COMMENT_PATHS = ["section .comments div .comment p", "div .comments ol li p", "div .comment p", "ul .comments li", "div .comments div p", "section .comments p"]
#: Comments after the main text, in containers without a telling name.
UNNAMED_PATHS = ["div ul li", "div ol li p", "div ul li div p", "section ul li", "section div ul li p"]
#: How the last line of a page begins, often in a container without a telling name.
CLOSING = ("©", "© 2024", "Copyright", "Copyright ©", "(c) 2023")


@lru_cache(maxsize=200_000)
def _place(name: str, size: int) -> int:
    return crc32(name.encode("utf-8", "surrogatepass")) % size


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block."""
    rows = np.zeros((len(blocks), FEATURES), np.float32)
    for row, block in zip(rows, blocks):
        for label in block.path:
            row[_place(label, PATHS)] = 1
        words = block.text.lower().split()
        hashed = np.bincount([_place(w, WORDS) for w in words], minlength=WORDS)
        row[PATHS:PATHS + WORDS] = hashed / len(words)
        size = len(block.text)
        row[-4:] = np.log1p(size) / 8, min(1.0, block.linked / size), min(1.0, len(words) / 50), block.text[-1] in ".!?"
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(weights: list[np.ndarray], x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """One LSTM over ``x`` (steps, pages, features); steps where ``mask`` is 0 leave the state as it is."""
    into, again, bias = weights
    state = memory = np.zeros((x.shape[1], HIDDEN), np.float32)
    given = x @ into + bias
    out, trace = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        gates = given[t] + state @ again
        take, keep, show = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        new = np.tanh(gates[:, 3 * HIDDEN:])
        on = mask[t][:, None]
        before, memory = memory, on * (keep * memory + take * new) + (1 - on) * memory
        lifted = np.tanh(memory)
        trace.append((state, before, take, keep, show, new, lifted, on))
        state = on * show * lifted + (1 - on) * state
        out[t] = state
    return out, trace


def _back(weights: list[np.ndarray], x: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
    """Gradients of one LSTM's weights, given the gradient of its output."""
    into, again, _ = weights
    d_gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    d_again = np.zeros_like(again)
    d_state = d_memory = np.zeros((x.shape[1], HIDDEN), np.float32)
    for t in range(len(x) - 1, -1, -1):
        state, before, take, keep, show, new, lifted, on = trace[t]
        d_out = d_state + wanted[t]
        d_cell = d_memory + on * d_out * show * (1 - lifted**2)
        d_gates[t] = on * np.concatenate(
            [d_cell * new * take * (1 - take), d_cell * before * keep * (1 - keep), d_out * lifted * show * (1 - show), d_cell * take * (1 - new**2)], axis=1
        )
        d_again += state.T @ d_gates[t]
        d_state = d_gates[t] @ again.T + (1 - on) * d_out
        d_memory = on * d_cell * keep + (1 - on) * d_memory
    flat = d_gates.reshape(-1, 4 * HIDDEN)
    return [x.reshape(-1, x.shape[2]).T @ flat, d_again, flat.sum(axis=0)]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), FEATURES), np.float32), np.zeros((steps, len(pages)), np.float32)
    for k, rows in enumerate(pages):
        x[:len(rows), k], mask[:len(rows), k] = rows, 1
    return x, mask


def _chances(weights: list[np.ndarray], x: np.ndarray, mask: np.ndarray):
    ahead, trace_ahead = _run(weights[:3], x, mask)
    behind, trace_behind = _run(weights[3:6], x[::-1], mask[::-1])
    both = np.concatenate([ahead, behind[::-1]], axis=2)
    return _sigmoid(both @ weights[6] + weights[7]), both, trace_ahead, trace_behind


def train(pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 6, batch: int = 32, rate: float = 0.01) -> list[np.ndarray]:
    """Fit the labeller on (features, labels) of pages."""
    random = np.random.default_rng(4)
    shapes = [(FEATURES, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (4 * HIDDEN,)] * 2 + [(2 * HIDDEN,), ()]
    weights = [np.asarray(random.normal(0, 0.1, s), np.float32) if len(s) != 1 or s[0] == 2 * HIDDEN else np.zeros(s, np.float32) for s in shapes]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = random.permutation(len(pages))
        for start in range(0, len(order), batch):
            chosen = [pages[k] for k in order[start:start + batch]]
            x, mask = _padded([rows for rows, _ in chosen])
            labels = np.zeros(mask.shape, np.float32)
            for k, (_, own) in enumerate(chosen):
                labels[:len(own), k] = own
            chances, both, trace_ahead, trace_behind = _chances(weights, x, mask)
            error = (chances - labels) * mask / mask.sum()
            d_both = error[:, :, None] * weights[6]
            slopes = _back(weights[:3], x, trace_ahead, d_both[:, :, :HIDDEN])
            slopes += _back(weights[3:6], x[::-1], trace_behind, d_both[::-1, :, HIDDEN:])
            slopes += [(error[:, :, None] * both).sum(axis=(0, 1)), error.sum()]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                change = rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                weights[k] = np.asarray(weights[k] - change, np.float32)
    return weights


def _named_label(block: Block) -> bool:
    labels = set(block.path)
    return bool(labels & CONTENT) and not labels & OTHER


def training_pages(pages: list[list[Block]], composed: int = 800) -> list[tuple[np.ndarray, np.ndarray]]:
    """The sampled pages with labels by name, and pages composed of their texts."""
    random = np.random.default_rng(9)
    ready = []
    texts = []
    for blocks in pages:
        labels = [_named_label(b) for b in blocks]
        if any(labels) and not all(labels):
            ready.append((features(blocks[:80]), np.array(labels[:80], np.float32)))
        texts += [b.text for b in blocks if len(b.text) > 20][:40]
    texts = texts or ["Text of a page.", "More text, and a little more of it."]

    def snippet(longest: int) -> str:
        words = texts[random.integers(len(texts))].split()
        start = random.integers(len(words))
        return " ".join(words[start:start + random.integers(1, longest + 1)])

    def others(paths: list[str], most: int) -> list[Block]:
        found = []
        for _ in range(random.integers(0, most + 1)):
            path = ("html", "body", *paths[random.integers(len(paths))].split())
            linked = path[-1] == "a"
            path = path[:-1] if linked else path  # names inside a line are no part of a block's path
            for _ in range(random.integers(1, 7)):
                text = snippet(4 if linked else 25)
                found.append(Block(path, text, len(text) if linked else 0))
        return found

    for _ in range(composed):
        path = ("html", "body", *CONTENT_PATHS[random.integers(len(CONTENT_PATHS))].split())
        blocks, labels = others(BEFORE_PATHS, 3), []
        labels += [0] * len(blocks)
        for k in range(random.integers(1, 12)):
            if k == 0 and random.random() < 0.7:
                blocks.append(Block((*path[:-1], "h1"), snippet(9), 0))
                labels.append(1)
            text = texts[random.integers(len(texts))] if random.random() < 0.8 else snippet(6)
            blocks.append(Block((*path[:-1], "ul", "li") if random.random() < 0.1 else path, text, 0))
            labels.append(1)
            if random.random() < 0.1:
                inner = others([" ".join([*path[2:-1], p]) for p in INSIDE_PATHS], 1)
                blocks += inner
                labels += [0] * len(inner)
        if random.random() < 0.3:
            inner = others([" ".join([*path[2:-1], p]) for p in COMMENT_PATHS], 2)
            blocks += inner
            labels += [0] * len(inner)
        after = others(UNNAMED_PATHS, 2) if CONTENT & set(path) and random.random() < 0.3 else []
        after += others(AFTER_PATHS, 4)
        if random.random() < 0.4:
            container = ("html", "body", *[("div",), ("p",), ("div", "p"), ("footer", "p")][random.integers(4)])
            after.append(Block(container, f"{CLOSING[random.integers(len(CLOSING))]} {snippet(6)}", 0))
        ready.append((features(blocks + after), np.array(labels + [0] * len(after), np.float32)))
    return ready


def label_pages(weights: list[np.ndarray], pages: list[list[Block]], most_steps: int = 20_000) -> list[np.ndarray]:
    """Whether each block of each page is main text; pages of like length are read together."""
    labels = [np.zeros(0, bool) for _ in pages]
    order = [k for k in sorted(range(len(pages)), key=lambda k: -len(pages[k])) if pages[k]]
    while order:
        count = max(1, min(len(order), most_steps // len(pages[order[0]])))
        now, order = order[:count], order[count:]
        x, mask = _padded([features(pages[k]) for k in now])
        chances = _chances(weights, x, mask)[0]
        for column, k in enumerate(now):
            labels[k] = chances[:len(pages[k]), column] > 0.5
    return labels


def _extract(weights: list[np.ndarray], at: int):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                pages = [blocks_of(page.as_py()) for page in batch.column(at)]
                texts = [
                    "\n\n".join(block.text for block, main in zip(blocks, labels) if main)
                    for blocks, labels in zip(pages, label_pages(weights, pages))
                ]
                rest = [k for k in range(batch.num_columns) if k != at]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k) for k in rest), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    [*(batch.schema.names[k] for k in rest), "text", "n_chars"],
                )

    return extract


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages``: ``page_id``, ``url``, ``text``, ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Blocks keep the order of the page, joined by an empty line.  A page that is NULL,
    empty or without main text gives an empty text.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string"))
    share = rows.where(F.length("html").between(1, SAMPLE_CHARS)).agg(F.count(F.lit(1))).first()[0]
    drawn = F.pmod(F.xxhash64("page_id", F.lit(13)), F.lit(max(1, share))) < SAMPLE
    sample = rows.where(F.length("html").between(1, SAMPLE_CHARS) & drawn).orderBy("page_id", "html").select("html").limit(2 * SAMPLE)
    weights = train(training_pages([blocks_of(r["html"]) for r in sample.toLocalIterator()]))
    schema = rows.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    return rows.mapInArrow(_extract(weights, 2), schema)
