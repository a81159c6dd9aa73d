"""Main text of web pages by two passes of rules over their blocks.

The first pass decides blocks by stop-word density, length and link density, and by the parts of
a page that elements name outright (articles, menus, forms and so on).  Short blocks for which
that says nothing are decided in the second pass: they take the label of the nearest decided one.
Stop words decide nothing on pages in languages that have none listed here.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.DOTALL)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
LANGUAGE = re.compile(r"""<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", re.IGNORECASE)
# letters of scripts without spaces between words, and of all scripts but Latin
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
NOT_LATIN = re.compile(r"[^\W\d_\u0000-\u024f\u1e00-\u1eff]")

# elements whose content is never text of the page
SKIPPED = frozenset("script style noscript template title svg annotation annotation-xml iframe object canvas textarea select button".split())
# those that run to the end of the page if nothing closes them; of the others only the tag counts then
RAW = frozenset("script style title iframe textarea".split())
# those that a second opening tag ends
NOT_NESTED = frozenset(["button", "select"])
# elements that end the block before them
BREAKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split())
CONTAINERS = frozenset(
    "article aside body details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
MAIN = frozenset(["article", "main"])
FORMS = frozenset(["fieldset", "form"])
APART = frozenset("aside dialog footer menu nav".split())
# whole values in class, id or role that name what stands beside the text
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer form menu "
    "modal nav navbar navigation newsletter notice notification popup promo promotion related reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget complementary contentinfo comment-list comments-area "
    "cookie-banner cookie-consent cookie-notice main-nav nav-menu related-posts share-buttons site-footer".split())
# parts of longer names, as in ``author-sidebar``, that do so in elements with less than half of the page's text
BESIDE_PARTS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies footer menu nav navbar navigation "
    "newsletter notice popup promo related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
COMMENT_PARTS = frozenset("comment commentlist comments".split())
# parts that tell of a layout or a state instead, as in ``with-sidebar`` and ``comments-open``
LAYOUT_PARTS = frozenset("closed disabled enabled has no open with without".split())
LISTED_LANGUAGES = frozenset(["en", "fr", "de", "es"])
# frequent words of these languages
STOP_WORDS = frozenset(
    "a and are as at be by for from have in is it not of on or that the this to was were which with you "
    "au avec ce dans des du elle en est et il la le les ne pas pour par que qui se sur un une "
    "auf aus das dem den der die ein eine er es im ist mit nicht sich sie und von zu "
    "como con del el los las más no para por su una y lo al".split())

LINKED = 0.5  # share of characters in links from which a block is a list of links
DENSE = 0.2  # share of stop words from which a block reads as prose
SHORT = 12  # words under which density says little


@dataclass(eq=False)
class Element:
    name: str
    around: Element | None
    named: bool  # its class, id or role names something beside the text
    hinted: bool  # a part of a name does, which counts unless most of the page is inside
    apart: bool  # it is or stands in an element for what is beside the text
    wraps: bool = False  # it is or holds the page's main element or first article
    size: int = 0  # characters of text inside
    place: bool | None = None  # main text, beside it, or nothing known


@dataclass
class Block:
    element: Element | None = None
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    place: bool | None = None  # that of the surrounding element


def beside_by_name(element: str, attributes: str) -> tuple[bool, bool]:
    """Whether names of an element say that it stands beside the text, and whether parts of names hint at it.

    The id of a section is an anchor that tells its topic, so only reader comments are known by it.
    """
    named = hinted = False
    for attribute, *values in NAMES.findall(attributes):
        anchor = element == "section" and attribute.lower() == "id"
        for name in "".join(values).lower().split():
            parts = set(re.split("[-_]+", name))
            if parts.isdisjoint(LAYOUT_PARTS):
                named |= not parts.isdisjoint(COMMENT_PARTS) or name in BESIDE_NAMES and not anchor
                hinted |= not parts.isdisjoint(BESIDE_PARTS) and not anchor
    return named, hinted


def settle_places(elements: list[Element], blocks: list[Block]) -> None:
    """Set the places of elements, given outermost first, and of the blocks in them.

    What wraps the main element or the first article is not beside the text, whatever its name;
    nor is a form around most of the page.
    """
    for block in blocks:
        if block.element:
            block.element.size += sum(map(len, block.parts))
    for element in reversed(elements):
        if element.around:
            element.around.size += element.size
    total = sum(len(part) for block in blocks for part in block.parts)
    for element in elements:
        element.place = element.around.place if element.around else None
        if element.wraps or element.name in FORMS and 2 * element.size > total:
            beside = False
        else:
            beside = (element.named or element.name in APART or element.name in FORMS
                      or element.hinted and 2 * element.size < total)
        if beside or element.name == "header" and element.place is None and not element.wraps:
            element.place = False
        elif element.name in MAIN and element.place is None:
            element.place = True
    for block in blocks:
        block.place = block.element.place if block.element else None


def blocks_of(page: str) -> list[Block]:
    """Blocks with text, in page order."""
    blocks, block = [], Block()
    elements: list[Element] = []
    open_elements: list[Element] = []
    links = at = 0
    article_found = False
    unclosed = set()  # names that no closing tag follows any more

    def add(text: str) -> None:
        if text:
            block.parts.append(unescape(text) if "&" in text else text)
            block.linked += len(text) * (links > 0)

    while found := TOKEN.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        closing = bool(found[1] or found[4])
        if name in SKIPPED and not closing:
            if name not in unclosed and not (found[3] or found[6] or "").endswith("/"):
                end = re.compile(rf"<{'/?' if name in NOT_NESTED else '/'}{name}(?![\w-])[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
                if end is None:
                    unclosed.add(name)
                    at = len(page) if name in RAW else at
                elif end[0][1] == "/":
                    at = end.end()
            block.parts.append(" ")
        elif name == "br":
            block.parts.append(" ")
        elif name == "a":
            links = 0 if closing else 1
        elif name in BREAKS:
            blocks.append(block)
            links = 0
            if name in CONTAINERS:
                if closing:
                    depth = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i].name == name), None)
                    if depth is not None:
                        del open_elements[depth:]
                else:
                    around = open_elements[-1] if open_elements else None
                    named, hinted = beside_by_name(name, found[3] or found[6] or "") if name != "body" else (False, False)
                    element = Element(name, around, named, hinted,
                                      name in APART or name != "main" and around is not None and around.apart)
                    elements.append(element)
                    open_elements.append(element)
                    if name == "main" or name == "article" and not article_found and not element.apart:
                        article_found |= name == "article"
                        while element and not element.wraps:
                            element.wraps, element = True, element.around
            block = Block(open_elements[-1] if open_elements else None)
    add(page[at:])
    blocks.append(block)
    settle_places(elements, blocks)
    return [b for b in blocks if any(not part.isspace() for part in b.parts)]


def first_pass(block: Block, text: str) -> tuple[bool | None, int]:
    """Whether the block is main text, None if it is too short to tell; and its words if stop words decided that."""
    if block.place is False or block.linked > LINKED * len(text):
        return False, 0
    if block.place:
        return True, 0
    words = text.lower().split()
    n_words = len(words) if text.isascii() else len(words) + len(UNSPACED.findall(text)) // 2
    if n_words < SHORT:
        return None, 0
    if sum(word.strip(".,;:!?") in STOP_WORDS for word in words) >= DENSE * len(words):
        return True, n_words
    if not text.isascii() and 3 * len(NOT_LATIN.findall(text)) > len(text):
        return True, 0
    return False, n_words


def labels_of(page: str, blocks: list[Block], texts: list[str]) -> list[bool | None]:
    """First-pass labels.  Where stop words turn down most of the words they decide on, or the page
    names a language without any, they don't fit its language, and long blocks count as text."""
    found = [first_pass(block, text) for block, text in zip(blocks, texts)]
    language = LANGUAGE.search(page)
    dense = sum(n for label, n in found if label)
    if language and language[1].lower() not in LISTED_LANGUAGES or 2 * dense < sum(n for _, n in found):
        return [label or n > 0 if label is not None else None for label, n in found]
    return [label for label, _ in found]


def main_text(page: str | None) -> str:
    """The main text, a line for each block, white space inside blocks made single spaces."""
    page = page or ""
    blocks = blocks_of(page)
    texts = [" ".join("".join(block.parts).split()) for block in blocks]
    labels = labels_of(page, blocks, texts)
    decided = [i for i, label in enumerate(labels) if label is not None]
    if not decided:
        return "\n".join(texts)
    before, after = -1, 0  # places in ``decided``; of two equally near the following one counts, as for headings
    kept = []
    for i, text in enumerate(texts):
        while after < len(decided) and decided[after] < i:
            before, after = after, after + 1
        near = [decided[k] for k in (after, before) if 0 <= k < len(decided)]
        if labels[min(near, key=lambda k: abs(k - i))]:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", *keep: str) -> DataFrame:
    """The id, the columns ``keep``, ``text`` and ``n_chars`` of every page.

    Null and empty pages and pages without main text give an empty text.  Repeated rows and
    null ids are returned as they came; columns not named are left out.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])

    names = [id_column, *keep]
    rows = pages.select(*(F.col(name).alias(f"c{i}") for i, name in enumerate(names)), F.col(html_column).alias("html"))
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema.fields[:-1])
    return rows.mapInArrow(extracted, f"{kinds}, text string").select(
        *(F.col(f"c{i}").alias(name) for i, name in enumerate(names)), "text",
        F.char_length("text").cast("long").alias("n_chars"))
