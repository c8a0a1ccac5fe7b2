"""Main text of web pages by two-pass block rules.

A page is cut into blocks at block-level tags.  The first pass decides the
clear cases: blocks in page furniture (menus, footers, adverts, forms, reader
comments, ...) and, outside articles, blocks that mostly consist of links are out;
blocks with enough text and enough stop words are in.  Short or unusual blocks stay open
and, in the second pass, take the label of the nearest decided block in the
same part of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from opsframe.llm.blocks import text_blocks

# What stands between a tag's name and its end; quotes enclose a value only right after the equals sign.
_ATTRIBUTES = r"(?>(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*)"
# Comments, elements whose content is not text, and tags with their attributes.  A head needs no closing tag: apart from
# its title, all that it may hold is left out anyway.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    r"|<(script|style|noscript|template|svg|title|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})>|<[!?/a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
_HIDDEN = re.compile(r"(?<!\S)hidden(?![^\s=/])", re.I)
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

BLOCK_TAGS = frozenset("""
address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
# Elements that end where one of the same kind begins, and the element that holds them.
ENDED_BY = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
            "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",))}
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE_TAGS = frozenset("aside button dialog footer form menu nav".split())
# How sure it is that an element is page furniture: by a name alone, or by its tag or because it is hidden.
NAMED, CERTAIN = 1, 2
# Classes, ids and roles, or their first words, that name page furniture.
FURNITURE_NAMES = frozenset("""
ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies
search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a all also an and are as at be been but by can for from had has have he her his i if in into is it its more no not of
on one or our she so than that the their them there they this to was we were what when which who will with you
au aux avec ce ces dans de des du elle en est et il je la le les leur mais ne nous on ou par pas plus pour qu que qui
sa se ses son sont sur un une vous
als am auch auf aus bei das dem den der des die durch ein eine einem einen einer er es für hat ich im ist mit nach
nicht noch nur oder sich sie sind so über um und von vor war wie wir zu zum zur
al como con del el ella entre era es esta este fue ha hay las lo los me mi muy más o para pero por sin sobre su sus
también y ya
""".split())

MIN_GOOD_CHARS = 70
MIN_STOP_DENSITY = 0.15
MAX_LINK_DENSITY = 0.5


def _named_furniture(attributes: str) -> int:
    names = {name.lower() for groups in _NAMES.findall(attributes) for name in "".join(groups).split()}
    if "hidden" in names or _HIDDEN.search(_QUOTED.sub("'' ", attributes)) or _NOT_SHOWN.search(attributes):
        return CERTAIN
    firsts = {found[0] for found in map(_WORD.search, names) if found}
    return 0 if FURNITURE_NAMES.isdisjoint(firsts) else NAMED


def _furniture(tag: str, attributes: str, around: int, in_article: bool) -> int:
    """Whether an element is page furniture, given what is ``around`` it."""
    if tag in FURNITURE_TAGS or (tag == "header" and not in_article):
        return CERTAIN
    if tag in ("article", "main"):
        # A wrapper's name says little about an article, unless that is named like a reader's comment.
        return 0 if around == NAMED and not _named_furniture(attributes) else around
    if not attributes or tag in ("html", "head", "body"):
        return around
    return max(around, _named_furniture(attributes))


def _end_open_element(stack: list[tuple[str, int, bool]], tag: str) -> None:
    """Close what HTML lets an opening block tag close: a paragraph, and the item, cell or row before."""
    depth = len(stack)
    while depth and stack[depth - 1][0] not in BLOCK_TAGS:
        depth -= 1
    if depth and stack[depth - 1][0] == "p":
        del stack[depth - 1:]
    ended, holders = ENDED_BY.get(tag, ((), ()))
    for depth in range(len(stack) - 1, -1, -1) if ended else ():
        if stack[depth][0] in holders:
            break
        if stack[depth][0] in ended:
            del stack[depth:]
            break


def page_blocks(page: str) -> list[tuple[str, int, bool, bool]]:
    """Blocks in page order: text, characters in links, in page furniture, in an article."""
    blocks: list[tuple[str, int, bool, bool]] = []
    pieces: list[str] = []
    stack: list[tuple[str, int, bool]] = []  # open tag, furniture here, article here
    furniture, article = 0, False
    links = link_chars = at = 0

    def close_block() -> None:
        nonlocal link_chars
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((text, link_chars, furniture > 0, article))
        pieces.clear()
        link_chars = 0

    def take(text: str) -> None:
        nonlocal link_chars
        if text:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            if links:
                link_chars += len(text.strip())

    for found in _MARKUP.finditer(page):
        take(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if not tag or tag in VOID_TAGS - {"hr"}:
            continue
        if tag == "a":
            links = 0 if found[2] else 1
            continue
        if tag in BLOCK_TAGS:
            close_block()
        if found[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            furniture, article = stack[-1][1:] if stack else (0, False)
            continue
        if tag in BLOCK_TAGS:
            _end_open_element(stack, tag)
            furniture, article = stack[-1][1:] if stack else (0, False)
        if tag != "hr" and not found[4].endswith("/"):
            here = _furniture(tag, found[4], furniture, article)
            stack.append((tag, here, article or tag in ("article", "main")))
        furniture, article = stack[-1][1:] if stack else (0, False)
    take(page[at:])
    close_block()
    return blocks


def _first_pass(text: str, link_chars: int, furniture: bool, article: bool) -> bool | None:
    if furniture:
        return False
    if link_chars > MAX_LINK_DENSITY * len(text):
        return None if article else False
    if len(text) < MIN_GOOD_CHARS:
        return None
    words = _WORD.findall(text.lower())
    if sum(word in STOP_WORDS for word in words) >= MIN_STOP_DENSITY * max(1, len(words)):
        return True
    return None


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty for a null page or one without an article."""
    if not page:
        return ""
    blocks = page_blocks(page)
    labels = [_first_pass(*block) for block in blocks]
    if True not in labels:
        # A language without known stop words: length and links alone decide.
        labels = [True if label is None and len(text) >= MIN_GOOD_CHARS else label for (text, *_), label in zip(blocks, labels)]
    before, after = _decided_neighbours(blocks, labels), _decided_neighbours(blocks[::-1], labels[::-1])[::-1]
    kept = []
    for (text, _, _, article), label, *found in zip(blocks, labels, before, after):
        if label is None:
            # The nearest wins, a good one on a tie; without any, an article's own block is text.
            near = [(distance, not good) for distance, good in filter(None, found)]
            label = not min(near)[1] if near else article
        if label:
            kept.append(text)
    return "\n".join(kept)


def _decided_neighbours(blocks: list, labels: list[bool | None]) -> list[tuple[int, bool] | None]:
    """For every block, distance and label of the last decided one before it in its part of the page.

    Furniture, and the edges of an article, break a page into parts.
    """
    found, last, part = [], None, None
    for i, ((_, _, furniture, article), label) in enumerate(zip(blocks, labels)):
        if furniture or article != part:
            last, part = None, article
        found.append((i - last, labels[last]) if last is not None else None)
        if label is not None and not furniture:
            last = i
    return found


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "html"):
        texts = [main_text(page) for page in block.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [block.column("page_id"), block.column("url"), pa.array(texts, pa.string()),
             pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` needs a bigint ``page_id``, ``url`` and ``html``; other columns
    are ignored.  Character references are decoded and white space within a
    block becomes one space.  A null page, or one without main text, gives an
    empty text.  Pages are independent, so no rows are shuffled.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id bigint, url string, text string, n_chars bigint")
