"""Main text of web pages, by comparing each page with its nearest neighbour on the same host.

Pages of one host share their frame: menus, notices, adverts and footers.  Each
page is paired with the page whose URL path is next to its own, the text
lines of both are aligned by their longest common subsequence, and the shared
lines are deleted.  The contents of a frame element often rotate (another
advert, other links), so such an element is one line that is known by its markup, not by its words.

Inside what a page marks as its article, single lines recur as headings and
quotations, so there only whole elements with a class, id or role are deleted: if the neighbour has all
their lines, as it has those of a notice, or if their names speak of a frame and the neighbour has an
element marked alike.  Names alone decide only where there is no neighbour.  Articles that are
copies of each other lose nothing.  Outside a marked article, an element that the neighbour has too,
marked alike, is frame whatever its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.llm import tables

# Outside quotes no tag runs past the next "<", so unclosed ones cost no more than their own length.
TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^<>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose contents are not text to read.
RAW = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "select", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "math", "mfrac", "mi", "mn", "mo", "mrow", "msqrt", "msub", "msup", "mtext", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
ARTICLE = {"article", "main"}
FRAME = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
# Words in class, id and role names that mark a frame element.
FRAME_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs",
               "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "menu",
               "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share",
               "sidebar", "social", "sponsor", "sponsored", "subscribe"}
# In a name, these say what surrounds or lacks a frame: "with-sidebar", "ad-free".
NEGATIONS = {"free", "has", "no", "with", "without"}

# Names that need no neighbour to confirm them inside an article.
SURE = {"ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "sponsored"}

# What it is compared by, its text, whether it lies in the article, and of the innermost element around it that has
# a class, id or role: its number (inside the article) and how it is marked (if that may tell that it is frame).
Line = tuple[str, str, bool, int, str]


def _frame_name(tag: str, attributes: str, in_article: bool) -> str | None:
    """What a frame element is compared by; None for other elements."""
    if tag in FRAME or tag == "header" and not in_article:
        return tag
    if tag in ("html", "body", "main"):
        return None
    # An outermost article is the main text unless it is a reader's comment.
    names = {"comment", "comments"} if tag == "article" and not in_article else FRAME_NAMES
    for _, *values in ATTRIBUTE.findall(attributes):
        for name in "".join(values).lower().split():
            words = re.split(r"[^a-z0-9]+", name)
            if not NEGATIONS.intersection(words):
                for word in (words[0], words[-1]):
                    if word in names:
                        return word
    return None


def lines_of(html: str | None) -> list[Line]:
    """The text lines of a page: one per block, and one per outermost frame element."""
    html, lines, words = html or "", [], []
    stack: list[str] = []
    frame: tuple[int, str] | None = None  # depth and name of the outermost open frame element
    named: list[tuple[int, bool, int, str]] = []  # open elements with a name: depth, whether in the article, number, mark
    article = at = count = 0

    def flush() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            around = named[-1][2:] if named and named[-1][1] == (article > 0) else (0, "")
            lines.append((f"\0{frame[1]}" if frame else text, text, article > 0 and not frame, *around))

    while match := TAG.search(html, at):
        words.append(html[at:match.start()])
        at = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            words.append(" ")
        if tag not in INLINE and not frame:
            flush()
        elif tag not in INLINE:
            words.append(" ")
        if closing:
            if tag in stack:
                depth = len(stack) - 1 - stack[::-1].index(tag)
                if frame and depth <= frame[0]:
                    flush()
                    frame = None
                article -= sum(name in ARTICLE for name in stack[depth:])
                del stack[depth:]
                while named and named[-1][0] >= depth:
                    named.pop()
            continue
        if tag in RAW and not attributes.endswith("/"):
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID or attributes.endswith("/"):
            continue
        name = None if frame else _frame_name(tag, attributes, article > 0)
        doubtful = name and article and tag not in FRAME and name not in SURE
        if name and not doubtful:
            flush()
            frame = (len(stack), name)
        elif tag not in INLINE and tag not in ARTICLE and not (article and named and named[-1][1] and named[-1][3]):
            values = ["".join(value) for _, *value in ATTRIBUTE.findall(attributes)]
            if values:
                count += 1
                mark = f"{tag} {name}" if doubtful else "" if article else " ".join([tag, *values])
                named.append((len(stack), article > 0, count if article else 0, mark))
        stack.append(tag)
        article += tag in ARTICLE
    words.append(html[at:])
    flush()
    return lines


def shared_places(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` that belong to a longest common subsequence with ``other``.

    Equal ends are cut off first.  The dynamic program keeps one bit per place of ``own``: a row is a single
    large integer, so long pages stay cheap.
    """
    start = end = 0
    while start < min(len(own), len(other)) and own[start] == other[start]:
        start += 1
    while end < min(len(own), len(other)) - start and own[-1 - end] == other[-1 - end]:
        end += 1
    ends = {*range(start), *range(len(own) - end, len(own))}
    own, other = own[start:len(own) - end], other[start:len(other) - end]
    masks: dict[str, int] = {}
    for place, key in enumerate(own):
        masks[key] = masks.get(key, 0) | 1 << place
    row, rows = (1 << len(own)) - 1, []
    for key in other:
        hit = row & masks.get(key, 0)
        row = (row + hit | row - hit) & (1 << len(own)) - 1
        rows.append(row)
    found, i, j = set(), len(other), len(own)
    while i and j:
        if rows[i - 1] >> j - 1 & 1:      # nothing gained by this place
            j -= 1
        elif i > 1 and not rows[i - 2] >> j - 1 & 1:  # gained by an earlier line already
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.add(start + j)
    return found | ends


def _repeated_elements(own: list[Line], other: list[Line]) -> set[int]:
    """Named elements of an article that its neighbour has too, line for line.

    Articles that share more than half of their text are copies of each other and have none.
    """
    shared = shared_places([line[0] for line in own], [line[0] for line in other])
    length = min(sum(len(line[1]) for line in lines) for lines in (own, other))
    if 2 * sum(len(own[place][1]) for place in shared) > length:
        return set()
    return {line[3] for line in own} - {0} - {line[3] for place, line in enumerate(own) if place not in shared}


def main_text(own: list[Line], other: list[Line]) -> str:
    """The page's lines without frame and without what its neighbour shares.

    Without a neighbour to tell what else is frame, a marked article is all of the main text.
    """
    (inside, outside), (their_inside, their_outside) = (
        ([line for line in lines if line[2]], [line for line in lines if not line[2]]) for lines in (own, other))
    repeated = _repeated_elements(inside, their_inside)
    marks = {line[4] for line in their_inside}
    left = {id(line) for line in inside
            if line[3] not in repeated and not (line[4] and (line[4] in marks or not their_inside))}
    if other or not inside:
        shared = shared_places([line[0] for line in outside], [line[0] for line in their_outside])
        marks = {line[4] for line in their_outside} - {""} if inside else set()
        left |= {id(line) for place, line in enumerate(outside)
                 if place not in shared and line[4] not in marks and not line[0].startswith("\0")}
    return "\n\n".join(line[1] for line in own if id(line) in left)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page.

    ``pages`` needs page_id, url and html; other columns are ignored.  Null
    and empty pages have an empty text.  A page is compared with the one before
    it in the order of paths and queries, or with the next if it comes first.  Pages with the same address or the
    same lines are not compared with each other; one without any other page on
    its host loses only what its markup shows to be frame.  Repeated rows stay.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []         # first pages of a host, until one with another path comes
        before: list[Line] | None = None  # lines of the last page with another path
        place, lines = None, []

        def written(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [[], [], []]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                names=["page_id", "url", "text"])

        for batch in batches:
            found = []
            for page_id, url, html, host, path in zip(*(column.to_pylist() for column in batch.columns)):
                new = lines_of(html)
                same_host = place is not None and host == place[0]
                if (host, path) != place and not (same_host and new == lines):
                    found += [(*page, main_text(held, new if same_host else [])) for *page, held in waiting]
                    waiting, before = [], lines if same_host else None
                    place = (host, path)
                lines = new
                if before is None:
                    waiting.append((page_id, url, new))
                else:
                    found.append((page_id, url, main_text(new, before)))
            yield written(found)
        yield written([(*page, main_text(held, [])) for *page, held in waiting])

    address = F.regexp_replace(F.lower(F.coalesce("url", F.lit(""))), "^[a-z]+://|#.*$", "")
    placed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                          F.regexp_extract(address, "^[^/?]*", 0).alias("host"),
                          F.regexp_replace(address, r"^[^/?]*|/(?=\?|$)", "").alias("path"))
    ordered = placed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInArrow(rows, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page, with its length."""
    return extract(tables.read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
