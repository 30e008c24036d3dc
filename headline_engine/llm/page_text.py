"""Main text of web pages by the text that gathers under their tag paths.

A page is read once into blocks of text, each with the path of tags from the
root to it.  For every path the text length per block and the share of
sentence punctuation are taken, smoothed over neighbouring blocks and fused into
one value.  Lists, tables and headings have little of either, so a path also
counts by the best path beside it.  Being inside an article element adds a
little.  Paths of menus, footers, adverts and the like are out; all others must
reach one threshold.  Time and memory grow in proportion to the page, however
many tags it leaves open.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine.llm.words import pieces
from headline_engine.session import configure, ship_package
from headline_engine.sources.tables import read_table

# Elements whose text is never shown or never part of an article.
HIDDEN = {"script", "style", "noscript", "template", "svg", "title", "textarea", "iframe", "select", "object"}
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Words in a class or id that mark what surrounds an article.
SURROUNDING = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|popup|modal|newsletter"
    r"|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|site-header|page-header|header|toolbar"
    r"|comments?|disqus|replies|related|recommended|share|sharing|social|widget|login|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
_TAG = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
_STOP = re.compile("[>\"']")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SENTENCE = re.compile(r"[.,;:!?…。、]")
ARTICLE, PLAIN, OUT = 2, 1, 0
# Tags of the elements that hold the whole page.
_WHOLE = ("", "html", "body")
# The value that a path needs, as a share of the page's best, and what an article element adds to it.
LEAST = 0.4
LEAD = 0.1
# What a path counts of the best path beside it.
BESIDE = 0.9
# An element with more of the page's text than this surrounds nothing, whatever its class says.
MOST_TEXT = 0.75


class Path(NamedTuple):
    """The tags from the root to an element: its own, and the place of the path around it, which always comes earlier."""

    around: int
    tag: str
    # The element's class, id and role.
    named: str
    # Whether the tags put it in an article, plain or out.
    part: int


class _Tags:
    """Finds where the tags of a page end, looking at no stretch of it more than a few times."""

    def __init__(self, html: str):
        self.html = html
        self.missing: set[str] = set()

    def find(self, mark: str, at: int) -> int:
        """The next place of ``mark``; -1, remembered for later calls, when none is left."""
        found = -1 if mark in self.missing else self.html.find(mark, at)
        if found < 0:
            self.missing.add(mark)
        return found

    def end(self, at: int) -> int:
        """The place after the ``>`` that ends the tag whose name ends at ``at``; the page's end without one.

        A quoted value may hold ``>``.  A quote whose partner is missing or
        opens another value does not count, so the tag ends at the next ``>``.
        """
        first = -1
        while stop := None if ">" in self.missing else _STOP.search(self.html, at):
            at = stop.end()
            if stop[0] == ">":
                return at
            if self.html[stop.start() - 1] != "=":
                continue
            if first < at:
                first = self.find(">", at)
            shut = self.find(stop[0], at)
            if shut < 0 or (0 <= first < shut and self.html[shut + 1 : shut + 2].strip(" \t\r\n\f/>")):
                return first + 1 or len(self.html)
            at = shut + 1
        self.missing.add(">")
        return len(self.html)


def text_blocks(html: str) -> tuple[list[tuple[int, str]], list[Path]]:
    """The page's blocks in order, each as the place of its path and its text, and all paths."""
    paths = [Path(-1, "", "", PLAIN)]
    places: dict[tuple[int, str, str], int] = {}
    # Open elements: the tag, the path, and the place here of the nearest element that is no inline one.
    stack: list[tuple[str, int, int]] = [("", 0, 0)]
    is_open: Counter[str] = Counter()
    blocks: list[tuple[int, str]] = []
    held: list[str] = []
    where = 0

    def close_block() -> None:
        text = " ".join(unescape("".join(held)).split())
        if text:
            blocks.append((where, text))
        held.clear()

    def shut(n: int) -> None:
        is_open.subtract(tag for tag, _, _ in stack[n:])
        del stack[n:]

    tags, at = _Tags(html), 0
    while at < len(html):
        tag = _TAG.search(html, at)
        end = tag.start() if tag else len(html)
        if end > at:
            if not held:
                where = stack[-1][1]
            held.append(html[at:end])
        if not tag:
            break
        if not tag[4]:
            mark = "-->" if tag[1] else ">"
            at = tags.find(mark, tag.end())
            at = at + len(mark) if at >= 0 else len(html)
            continue
        at = tags.end(tag.end())
        name = tag[4].lower()
        if name == "br" and held:
            held.append(" ")
        if name not in INLINE:
            close_block()
        if tag[3]:
            if is_open[name] > 0:
                shut(next(n for n in range(len(stack) - 1, 0, -1) if stack[n][0] == name))
            continue
        if name in HIDDEN:
            over = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            at = over.end() if over else len(html)
            continue
        if name in VOID or html[at - 2] == "/":
            continue
        if stack[stack[-1][2]][0] in _CLOSED_BY.get(name, ()):
            shut(stack[-1][2])
        around = stack[-1][1]
        named = ""
        if at - tag.end() > 1:
            named = " ".join(" ".join(a or b or c for a, b, c in _NAMED.findall(html, tag.end(), at - 1)).split())
        place = places.setdefault((around, name, named), len(paths))
        if place == len(paths):
            part = paths[around].part
            if part != OUT:
                if name in ASIDE or (name == "header" and part != ARTICLE):
                    part = OUT
                elif name in ("article", "main") or named == "main":
                    part = ARTICLE
            paths.append(Path(around, name, named, part))
        stack.append((name, place, stack[-1][2] if name in INLINE else len(stack)))
        is_open[name] += 1
    close_block()
    return blocks, paths


def _surrounding(paths: list[Path], sizes: list[float]) -> list[bool]:
    """Whether a class or id puts each path outside the article; ``sizes`` has the length of the text right in it."""
    held = list(sizes)
    for n in range(len(paths) - 1, 0, -1):
        held[paths[n].around] += held[n]
    most = MOST_TEXT * held[0]
    found = [False]
    for path, size in zip(paths[1:], held[1:]):
        marked = size <= most and path.tag not in _WHOLE and SURROUNDING.search(path.named)
        found.append(found[path.around] or bool(marked))
    return found


def _beside(paths: list[Path], values: list[float]) -> list[float]:
    """For each path the best value that an element around it holds: directly, or anywhere in an article element."""
    direct, inside = [0.0] * len(paths), [0.0] * len(paths)
    for n in range(len(paths) - 1, 0, -1):
        around = paths[n].around
        direct[around] = max(direct[around], values[n])
        inside[around] = max(inside[around], inside[n], values[n])
    best = [deep if path.tag in ("article", "main") else near for path, near, deep in zip(paths, direct, inside)]
    # What stands directly in the body says nothing about other elements' inside.
    reach, found = [0.0], [0.0]
    for path, value in zip(paths[1:], best[1:]):
        reach.append(max(reach[path.around], 0.0 if path.tag in _WHOLE else value))
        found.append(max(best[path.around], reach[path.around]))
    return found


def main_text(html: str | None) -> str:
    """The article's blocks, joined by line breaks; empty when there is none."""
    blocks, paths = text_blocks(html or "")
    if not blocks:
        return ""
    place = np.array([n for n, _ in blocks])
    size = np.array([len(text) for _, text in blocks], float)
    part = np.array([path.part for path in paths])
    sizes = np.bincount(place, size, len(paths))
    part[_surrounding(paths, np.where(part == OUT, 0, sizes).tolist())] = OUT
    part = part[place]
    marks = np.array([len(_SENTENCE.findall(text)) if kind else 0 for kind, (_, text) in zip(part.tolist(), blocks)], float)
    count = np.maximum(np.bincount(place, minlength=len(paths)), 1)
    length, pauses = sizes / count, np.bincount(place, marks, len(paths)) / count
    value = np.log1p(length)[place] * (0.1 + np.log1p(pauses)[place])
    value[part == OUT] = 0
    smooth = np.convolve(np.pad(value, 1, "edge"), [0.25, 0.5, 0.25], "valid")
    fused = np.bincount(place, np.sqrt(smooth * value), len(paths)) / count
    fused /= max(fused.max(), 1e-9)
    total = np.maximum(fused, BESIDE * np.array(_beside(paths, fused.tolist())))[place] + LEAD * (part == ARTICLE)
    total[part == OUT] = 0
    for n in range(len(blocks) - 2, -1, -1):
        # A heading belongs to what follows it.
        if part[n] != OUT and re.fullmatch("h[1-6]", paths[place[n]].tag):
            total[n] = max(total[n], total[n + 1])
    return "\n".join(text for (_, text), keep in zip(blocks, total >= LEAST) if keep)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "html"):
        texts = [main_text(html) for html in piece.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text, n_chars) with the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; further columns are
    ignored.  Character references are decoded and white space inside a block
    becomes one space.  A null or empty html, or one without an article, gives
    an empty text.  Broken markup is read as far as it goes.
    """
    ship_package(pages.sparkSession)
    return pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    ).mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(read_table(configure(spark), tables_dir, "pages"))
