"""Cutting HTML into its text blocks, each with the path of elements around it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Attributes of a tag; a quote opens a value only straight after "=".
ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
#: Comments, elements without readable text, declarations, tags.  Of the skipped elements only svg can close itself in HTML.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<svg(?=[\s/]){ATTRIBUTES}(?<=/)>"
    rf"|<(script|style|noscript|template|svg|iframe|textarea|title)(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*+>|\Z)"
    r"|<[!?][^>]*+>"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({ATTRIBUTES})>",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.IGNORECASE)
NAME = re.compile(r"[a-z]+")
#: Elements inside a line of text; every other element starts and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: What an opening element of the same kind closes when its end tag was left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    """A run of text without a block boundary: element names and class words around it, text, characters in links."""

    path: tuple[str, ...]
    text: str
    linked: int


def _labels(tag: str, attributes: str) -> tuple[str, ...]:
    words = [tag]
    if attributes and tag not in ("html", "body"):  # their classes describe the page, not its blocks
        for found in NAMED.finditer(attributes):
            words += ["." + w for w in NAME.findall((found[2] or found[3] or found[4] or "").lower())]
    return tuple(words)


def blocks_of(page: str | None) -> list[Block]:
    """The non-empty text blocks of a page in order; white space in them is one space, references are decoded."""
    page = page or ""
    blocks: list[Block] = []
    opened: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(tuple(label for _, labels in opened for label in labels), text, linked))
        parts.clear()
        linked = 0

    def close(names: set[str] | frozenset[str], within: int = 0) -> None:
        for depth in range(len(opened) - 1, within - 1, -1):
            if opened[depth][0] in names:
                del opened[depth:]
                return

    for found in MARKUP.finditer(page):
        if found.start() > at:
            text = html.unescape(page[at:found.start()])
            parts.append(text)
            if any(tag == "a" for tag, _ in opened[-3:]):
                linked += len(text)
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if found[2]:
            close({tag})
        elif tag not in VOID:
            if tag not in INLINE:
                close({"p"}, max((k + 1 for k, (name, _) in enumerate(opened) if name not in INLINE and name != "p"), default=0))
            if tag in CLOSES:
                lists = max((k + 1 for k, (name, _) in enumerate(opened) if name in ("ul", "ol", "dl", "table", "select")), default=0)
                close(CLOSES[tag], lists)
            opened.append((tag, _labels(tag, found[4])))
    parts.append(html.unescape(page[at:]))
    end_block()
    return blocks
