"""Main text of web pages by tag-path ratios.

A page's text falls into blocks, each with its path of tags from the root. For
every path, text length and punctuation are added up over its blocks and divided
by their number. The two ratios are smoothed along the page and fused into one score
together with the share of text outside links. The scores are added up in every
element that could hold the text, ``article`` and ``main`` among them, and the best
one is kept whole except for menus, so lists, tables and quotes stay in the text.
Elements that are never main text (menus, forms, adverts, comments, ...) are left
out before anything is counted.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huckline.llm.text import map_texts, read_table

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = "script|style|textarea|title|noscript|template|iframe|xmp"
#: Elements that are never part of the main text.
NEVER = set("head nav footer aside form button select option datalist dialog menu svg math canvas audio video object".split()) | set(RAW.split("|"))
#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output
    picture progress q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split())
#: An element of the first kind ends an open one of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements by which a page itself says where its text is.
OWN = {"article", "main"}
#: Elements that can hold all of a page's text; the empty name is the page itself.
HOLDERS = OWN | {"", "body", "center", "div", "section", "td"}
HEADING = re.compile("h[1-6]")
#: Words in class, id or role that name what is around the main text.
AROUND = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion menu nav navbar navigation
    breadcrumb breadcrumbs sidebar footer contentinfo complementary cookie cookies consent gdpr notice notices popup modal overlay
    comment comments commentlist disqus respond replies share sharing social related recommended newsletter subscribe
    subscription signup login search searchform pagination pager toolbar widget widgets alert dialog""".split())
#: Words that stand beside those in such names, as in share-buttons or comment-list.
BESIDE = set("""area bar block box button buttons container content entry form group header icons inline inner item items left link links
    list main module panel post posts right section slot thread title top unit wrap wrapper""".split())
#: The same as AROUND, unless they stand inside the article, where they name its own head.
ABOVE = set("header masthead banner topbar".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

TOKENS = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({RAW})\b(?:[^>"']|"[^"]*"|'[^']*'|["'])*+>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*>""",
    re.S | re.I)
NAMES = re.compile(r"""\b(class|id|role|style|aria-hidden|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Path(NamedTuple):
    """The tags from the root to an element, as a number of its own for each such path."""

    number: int
    listed: bool  # whether a list item is among the tags


class Element(NamedTuple):
    tag: str
    path: Path
    parent: int  # place in the list of elements; the page itself is 0 and has -1
    named: bool  # by class or id as something around the main text


class Block(NamedTuple):
    path: Path
    text: str
    linked: int  # characters inside links
    element: int  # the innermost one that isn't part of a line


class Open(NamedTuple):
    """An element that hasn't ended yet, with what holds for the text right in it."""

    tag: str
    element: int
    holder: int  # the innermost element that isn't part of a line
    out: bool
    inside: bool  # an article or main element
    linked: bool


def names_surroundings(value: str, inside: bool) -> bool:
    """Whether a class, id or role speaks of something around the main text.

    Inside the article one word doesn't decide: all words of a name must, so
    related-work and share-of-market stay while related-posts and share-buttons go.
    """
    if not inside:
        return not (AROUND | ABOVE).isdisjoint(x.lower() for x in WORDS.findall(value))
    names = ({x.lower() for x in WORDS.findall(name)} for name in value.split())
    return any(words & AROUND and words <= AROUND | BESIDE for words in names)


def left_out(tag: str, attributes: str, inside: bool) -> tuple[bool, bool]:
    """Whether the element is never main text, and whether its class or id names it as around the main text."""
    if tag in NEVER or tag == "header" and not inside:
        return True, False
    named = False
    if not attributes.strip() or tag in ("html", "body", "main") or inside and HEADING.fullmatch(tag):
        return False, False
    for name, value in NAMES.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True, False
        if name == "style":
            if "display:none" in value.replace(" ", "").lower():
                return True, False
        elif names_surroundings(value, inside):
            if name == "role":
                return True, False
            named = True
    return False, named


def totals(elements: list[Element], blocks: list[Block], values: Iterable[float]) -> list[float]:
    """What the blocks' values add up to in each element."""
    sums = [0.0] * len(elements)
    for x, value in zip(blocks, values):
        sums[x.element] += value
    for k in range(len(elements) - 1, 0, -1):
        sums[elements[k].parent] += sums[k]
    return sums


def without_named(elements: list[Element], found: list[Block]) -> list[Block]:
    """Leaves out elements named as around the main text, unless one is or holds the article or most of the text.

    If no name speaks against the page's only article, a long advert beside it is left out too.
    """
    if not any(x.named for x in elements):
        return found
    sizes = totals(elements, found, [len(x.text) for x in found])
    out = [False]
    for x in elements[1:]:
        out.append(x.named or out[x.parent])
    rest = sum(len(x.text) for x in found if not out[x.element])
    holds = set()
    # An article with less text than what no name speaks against is a comment or a teaser.
    article = max((k for k, x in enumerate(elements) if x.tag == "article"), key=sizes.__getitem__, default=0)
    while article > 0 and (holds or sizes[article] > rest):
        holds.add(article)
        article = elements[article].parent
    lone = sum(x.tag == "article" and sizes[k] > 0 and not out[k] for k, x in enumerate(elements)) == 1
    for k, x in enumerate(elements[1:], 1):
        out[k] = out[x.parent] or x.named and k not in holds and (lone or 2 * sizes[k] <= sizes[0])
    return [x for x in found if not out[x.element]]


def blocks(page: str) -> tuple[list[Element], list[Block]]:
    """The page's elements, and its blocks of text in order without the elements that are left out.

    The time doesn't depend on how deep elements are nested: open ones know what holds
    for their text, and ``places`` where each tag is open.
    """
    found: list[Block] = []
    paths: dict[tuple[int, str], Path] = {}
    elements = [Element("", Path(0, False), -1, False)]
    open_tags = [Open("", 0, 0, False, False, False)]
    places: dict[str, list[int]] = defaultdict(list)
    pieces: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join("".join(pieces).split()):
                holder = open_tags[-1].holder
                found.append(Block(elements[holder].path, text, linked, holder))
            pieces.clear()
            linked = 0

    def close(tags: set[str], until: set[str]) -> None:
        """Closes the innermost element of ``tags``, and what is open in it, if no ``until`` stands between."""
        innermost = lambda names: max((places[x][-1] for x in names if places[x]), default=0)
        k = innermost(tags)
        if not k or innermost(until) > k:
            return
        # The line goes on if only parts of it end.
        if open_tags[-1].holder >= open_tags[k].element:
            end_block()
        for x in open_tags[k:]:
            places[x.tag].pop()
        del open_tags[k:]

    def text_until(end: int) -> None:
        nonlocal linked
        if end > at and not open_tags[-1].out:
            text = html.unescape(page[at:end])
            pieces.append(text)
            if open_tags[-1].linked:
                linked += len(text.strip())

    at = 0
    for token in TOKENS.finditer(page):
        text_until(token.start())
        at = token.end()
        if not (tag := (token[3] or "").lower()):
            continue
        if token[2]:
            close({tag}, {"article", "body"} if tag in INLINE or tag in ("p", "li") else set())
            continue
        if tag not in INLINE:
            end_block()
            close({"p"}, {"td", "th", "li", "div", "article", "section", "blockquote"})
            if tag in ENDS:
                close(ENDS[tag], {"ul", "ol", "dl", "table"})
        elif tag == "br":
            pieces.append(" ")
        if tag in VOID:
            continue
        above, k = open_tags[-1], len(elements)
        never, named = (True, False) if above.out else left_out(tag, token[4], above.inside)
        path = elements[above.element].path
        path = paths.setdefault((path.number, tag), Path(len(paths) + 1, path.listed or tag == "li"))
        elements.append(Element(tag, path, above.element, named))
        places[tag].append(len(open_tags))
        open_tags.append(Open(tag, k, above.holder if tag in INLINE else k, never, above.inside or tag in OWN, above.linked or tag == "a"))
    text_until(len(page))
    end_block()
    return elements, without_named(elements, found)


def smooth(values: np.ndarray) -> np.ndarray:
    """Each value's mean with its neighbours, itself counted twice."""
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def text_holder(elements: list[Element], found: list[Block], by_path: dict[Path, float]) -> int | None:
    """The element with the best score: what its blocks add up to, times their mean, by character.

    More blocks raise the sum, and blocks on paths of little score lower the mean. An
    article or main element is kept whole if the best element is part of it.
    """
    sizes = totals(elements, found, [len(x.text) for x in found])
    sums = totals(elements, found, [len(x.text) * by_path[x.path] for x in found])
    scores = {k: sums[k] ** 2 / sizes[k] for k, x in enumerate(elements) if x.tag in HOLDERS and sizes[k]}
    best = k = max(scores, key=scores.__getitem__)
    if not scores[best]:
        return None
    while k > 0:
        if elements[k].tag in OWN:
            best = k
        k = elements[k].parent
    return best


def main_text(page: str | None) -> str:
    """The blocks of the element that holds the page's text, a line for each."""
    if not page:
        return ""
    elements, found = blocks(page)
    sums = defaultdict(lambda: np.zeros(4))
    for x in found:
        sums[x.path] += (len(x.text), len(PUNCTUATION.findall(x.text)), 1, min(x.linked, len(x.text)))
    everything = found
    found = [x for x in found if not (x.path.listed and sums[x.path][3] > 0.8 * sums[x.path][0])]  # without lists of links
    if not found:
        return ""
    rows = np.array([sums[x.path] for x in found])
    lengths, marks = smooth(rows[:, 0] / rows[:, 2]), smooth(rows[:, 1] / rows[:, 2])
    unlinked = 1 - rows[:, 3] / rows[:, 0]
    by_path: dict[Path, float] = defaultdict(float)
    for x, score in zip(found, lengths * (1 + marks) * unlinked):
        by_path[x.path] = max(by_path[x.path], score)
    chosen = text_holder(elements, found, by_path)
    if chosen is None:
        return ""
    above, k = set(), chosen
    while (k := elements[k].parent) >= 0:
        above.add(k)
    within = [False] * len(elements)
    for k, x in enumerate(elements):
        within[k] = k == chosen or k > 0 and within[x.parent]
    held = {x for x in found if within[x.element]}
    places = [k for k, x in enumerate(everything) if x in held]
    first, last = places[0], places[-1]
    # Lists of links are menus unless they stand in the article or between parts of the text.
    kept = lambda k, x: within[x.element] and (x in held or elements[chosen].tag in OWN or first < k < last)
    # A heading may stand before the element that has the text below it.
    heads = lambda x: elements[chosen].tag not in OWN and HEADING.fullmatch(elements[x.element].tag) and elements[x.element].parent in above
    return "\n".join(x.text for k, x in enumerate(everything) if kept(k, x) or k < first and heads(x))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    A null or empty page, and one without main text, has the empty text. Repeated
    rows are extracted each, null ids and urls stay null, and other columns are
    not looked at.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    chosen = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("text"))
    return map_texts(chosen, work, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the crawl."""
    return extract_main_text(read_table(spark, folder, "pages"))
