"""Main text of web pages, from the text that each tag path holds.

A page is read as a list of text blocks, each with the path of block tags from the root to it.
Text length and punctuation are summed per path, and their ratios to the number of blocks are smoothed over
the page, fused and compared with a threshold: article paragraphs share a path with much running text, while menus and
the like have paths with many short scraps.  The container is the deepest element around all selected paths, or the article that it lies in; its
other blocks (headings, short paragraphs, quotations) belong to the text as well, except for
parts that their tags mark as something else, or their names if they do not read like an article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the article.
HIDDEN_TAGS = frozenset(
    "head title style noscript template svg math canvas object iframe audio video map select option textarea button "
    "label input nav header footer aside menu dialog fieldset".split()
)

#: Elements that stay inside a line of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr br".split()
)

#: Elements without an end tag.
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Words in a class, id or role that mark a part as something else than the article, unless it holds running text.
OTHER_PARTS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promotion promotions banner banners popup modal "
    "overlay cookie cookies consent gdpr notice notices alert nav navbar navigation menu menus breadcrumb breadcrumbs sidebar aside "
    "widget widgets header masthead footer foot copyright comment comments disqus reply replies respond discussion related recommended "
    "recommendations share sharing social newsletter subscribe subscription signup login search form pagination pager toolbar tags "
    "complementary contentinfo".split()
)

#: Those of them whose parts may be running text too: comments of readers, adverts and notices on cookies.  Such a part
#: stays only if the main heading is in it, as in a frame around the whole page.
WORDY_PARTS = frozenset(
    "comment comments disqus reply replies respond cookie cookies consent gdpr ad ads advert adverts advertisement sponsor sponsored "
    "sponsors promo".split()
)

#: Elements whose ids are often made from their own words and say nothing about their kind.
TITLED_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())

#: Running text has blocks of so many characters, on an average weighted by length, and a punctuation mark in so many characters.
RUNNING_LENGTH, RUNNING_MARKS = 80, 200

#: Elements whose start ends an open element of the second set.
ENDS_OPEN = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}
}

#: Elements that divide a text and hold only a part of it.
TEXT_PARTS = frozenset("section ul ol li dl dt dd table thead tbody tfoot tr td th blockquote figure figcaption details pre p".split())

#: Neighbouring blocks on each side that smooth a block's ratios.
SMOOTHED = 1

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL | re.IGNORECASE,
)
_MARKS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_MAY_HIDE = re.compile(r"hidden|display", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")


def _named_apart(tag: str, attributes: str) -> set[str]:
    """Words in the names of an element that mark it as something else than the article; a form is marked by its tag."""
    own = {tag} & {"form"}
    if not attributes or tag in ("html", "body", "article", "main"):
        return own
    names = " ".join("".join(found) for kind, *found in _MARKS.findall(attributes) if kind.lower() != "id" or tag not in TITLED_TAGS)
    return own | OTHER_PARTS.intersection(part.lower() for part in _NAME_PART.findall(names))


def _hidden(attributes: str) -> bool:
    """Whether the attributes hide an element: ``hidden``, ``aria-hidden`` or a style without display."""
    for name, *values in _ATTRIBUTE.findall(attributes) if _MAY_HIDE.search(attributes) else ():
        name, value = name.lower(), "".join("".join(values).lower().split())
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and "display:none" in value):
            return True
    return False


def _set_apart(tag: str, attributes: str, around: list[str]) -> bool:
    """Whether an element is left out whatever it holds.  The header of an article belongs to it."""
    if tag in HIDDEN_TAGS:
        return tag != "header" or "article" not in around
    return bool(attributes) and tag not in ("html", "body", "article", "main") and _hidden(attributes)


def _of_the_article(blocks: list[tuple[tuple[str, ...], str]], names: set[str]) -> bool:
    """Whether the blocks of an element stay although its ``names`` set it apart: with the main heading, or as running text."""
    if any("h1" in path for path, _ in blocks):
        return True
    if not WORDY_PARTS.isdisjoint(names):
        return False
    texts = [text for _, text in blocks]
    length = sum(map(len, texts))
    marks = sum(len(_PUNCTUATION.findall(text)) for text in texts)
    return sum(len(text) ** 2 for text in texts) >= RUNNING_LENGTH * length and marks * RUNNING_MARKS >= length


def text_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """Tag path and text of each block that is not set apart, in page order."""
    blocks: list[tuple[tuple[str, ...], str]] = []
    named: list[tuple[int, int, set[str]]] = []  # depth, first block and names of each open element whose names set it apart
    open_tags: list[str] = []
    apart = 0  # depth of the outermost open element that is set apart, 0 outside
    parts: list[str] = []

    def end_block() -> None:
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                blocks.append((tuple(open_tags), text))
            parts.clear()

    def close(depth: int) -> None:
        nonlocal apart
        end_block()
        while named and named[-1][0] > depth:
            _, first, names = named.pop()
            if not _of_the_article(blocks[first:], names):
                del blocks[first:]
        del open_tags[depth:]
        apart = 0 if apart > depth else apart

    at = 0
    for piece in _PIECE.finditer(html):
        if not apart and piece.start() > at:
            parts.append(html[at : piece.start()])
        at = piece.end()
        tag = (piece[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE_TAGS:
            if tag in ("br", "img") and not apart:
                parts.append(" ")
            continue
        if piece[2]:
            if tag in open_tags:
                close(len(open_tags) - 1 - open_tags[::-1].index(tag))
            else:
                end_block()
            continue
        end_block()
        if "p" in open_tags and open_tags[-1] == "p":
            close(len(open_tags) - 1)
        while open_tags and open_tags[-1] in ENDS_OPEN.get(tag, ()):
            close(len(open_tags) - 1)
        if tag not in EMPTY_TAGS and not piece[4].endswith("/"):
            open_tags.append(tag)
            if not apart:
                if _set_apart(tag, piece[4], open_tags):
                    apart = len(open_tags)
                elif names := _named_apart(tag, piece[4]):
                    named.append((len(open_tags), len(blocks), names))
    if not apart:
        parts.append(html[at:])
    close(0)
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by single spaces; empty if there is none."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    paths, texts = [path for path, _ in blocks], [text for _, text in blocks]
    numbers = {path: n for n, path in enumerate(dict.fromkeys(paths))}
    of = np.array([numbers[path] for path in paths])
    uses = np.bincount(of)
    length = np.bincount(of, [len(text) for text in texts]) / uses
    punctuation = np.bincount(of, [len(_PUNCTUATION.findall(text)) for text in texts]) / uses
    window = np.ones(2 * SMOOTHED + 1)
    fused = np.ones(len(blocks))
    for ratio in (length, punctuation + 0.1):
        padded = np.pad(ratio[of], SMOOTHED, mode="edge")
        fused *= np.convolve(padded, window / len(window), "valid")
    fused = np.sqrt(fused)
    score = np.bincount(of, fused) / uses
    chosen = [path for path, n in numbers.items() if score[n] >= score[of].mean() / 2]
    container = commonprefix([path[:-1] for path in chosen])
    if "article" in container:
        container = container[: container.index("article") + 1]
    while container and container[-1] in TEXT_PARTS:
        container = container[:-1]
    return " ".join(text for path, text in blocks if path[: len(container)] == container)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``, others ignored).

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts, markup and comments of
    readers: character references decoded, white space single, blocks in page order with a space between them.
    A null or empty page, and one without an article, gives an empty text.  Repeated rows are answered row by row, and an
    empty table gives an empty one.
    """

    def texts(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in html], dtype="object")

    found = pages.select("page_id", "url", F.pandas_udf(texts, "string")("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
