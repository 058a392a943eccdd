"""Parse HTML into a flat list of text blocks with shallow features for boilerplate detection."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntFlag, auto
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class BlockContext(IntFlag):
    """Context flags derived from a block's enclosing elements."""

    ARTICLE = auto()
    MAIN = auto()
    CONTENT_NAME = auto()
    CHROME = auto()
    CHROME_NAME = auto()
    TITLE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    LIST_ITEM = auto()


_BOILERPLATE_MASK = int(BlockContext.CHROME | BlockContext.CHROME_NAME)


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements and ARIA roles, grouped by their effect on text extraction.
_INLINE_TAGS = _word_set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rb rp rt ruby s samp small source span strike strong sub sup time tt u var wbr"
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SIBLING_CLOSED_TAGS = _word_set("dd dt li p td th")
_IGNORED_TAGS = _word_set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video"
)
_BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog navigation search"
)
_CONTEXT_BY_TAG = {
    "article": BlockContext.ARTICLE,
    "main": BlockContext.MAIN,
    "h1": BlockContext.TITLE | BlockContext.HEADING,
    **dict.fromkeys(_word_set("h2 h3 h4 h5 h6"), BlockContext.HEADING),
    **dict.fromkeys(
        _word_set("aside dialog footer form header menu nav"), BlockContext.CHROME
    ),
    **dict.fromkeys(_word_set("blockquote p pre"), BlockContext.PARAGRAPH),
    **dict.fromkeys(_word_set("dd dt li"), BlockContext.LIST_ITEM),
}

# Keywords in class names and ids that commonly indicate main content or boilerplate.
_CONTENT_KEYWORDS = _word_set("article body content entry main post prose story text")
_BOILERPLATE_KEYWORDS = _word_set(
    "ad ads adsense advert advertisement advertising alert aside banner bottom breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion foot "
    "footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply share sharing side sidebar "
    "signup social sponsor sponsored subscribe tags teaser toolbar topbar widget"
)

# Class names such as "has-sidebar" describe the surrounding layout, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_BLOCK_KINDS = (
    BlockContext.TITLE,
    BlockContext.HEADING,
    BlockContext.PARAGRAPH,
    BlockContext.LIST_ITEM,
)

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "standing",
    *(kind.name.lower() for kind in _BLOCK_KINDS),
)


class TextBlock(NamedTuple):
    text: str
    words: int
    link_density: float
    place: int


class _OpenElement(NamedTuple):
    tag: str
    place: int
    linked: bool
    unseen: bool
    first_block: int


def _resolve_element_context(
    parent_context: int, tag: str, attributes: dict[str, str | None]
) -> int:
    """Return an element's context flags.

    Header tags, classes and ids count as boilerplate only outside articles.
    """
    flags = (
        0
        if tag == "header" and parent_context & BlockContext.ARTICLE
        else int(_CONTEXT_BY_TAG.get(tag, 0))
    )
    if not attributes or tag in ("html", "body"):
        return parent_context | flags
    if attributes.get("role") in _BOILERPLATE_ROLES:
        flags |= BlockContext.CHROME
    if attributes.get("role") == "main":
        flags |= BlockContext.MAIN
    class_and_id = _MODIFIER_CLASS_PATTERN.sub(
        "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    )
    tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(class_and_id)}
    if parent_context & BlockContext.ARTICLE:
        tokens.discard("header")
    if tokens & _BOILERPLATE_KEYWORDS:
        flags |= BlockContext.CHROME_NAME
    elif tokens & _CONTENT_KEYWORDS:
        flags |= BlockContext.CONTENT_NAME
    return parent_context | int(flags)


class _TextBlockParser(HTMLParser):
    """Split text into blocks at non-inline tags, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.stack = [_OpenElement("", 0, False, False, 0)]
        self.chrome: list[tuple[_OpenElement, int]] = []
        self.n_open: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked_words = 0

    def end_block(self) -> None:
        if words := "".join(self.pieces).split():
            link_density = min(1.0, self.linked_words / len(words))
            context = self.stack[-1].place & ~_BOILERPLATE_MASK
            self.blocks.append(
                TextBlock(" ".join(words), len(words), link_density, context)
            )
        self.pieces, self.linked_words = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        starts_block = (
            tag not in _INLINE_TAGS
            and tag not in _IGNORED_TAGS
            and not self.stack[-1].unseen
        )
        if starts_block:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        # A block element implicitly closes an open paragraph. A link or list item closes an open
        # element with the same tag.
        if starts_block and self.n_open["p"]:
            self.handle_endtag("p")
        if tag == "a" or (tag in _SIBLING_CLOSED_TAGS and tag == self.stack[-1].tag):
            self.handle_endtag(tag)
        parent, attributes = self.stack[-1], dict(attrs)
        style = (attributes.get("style") or "").replace(" ", "").lower()
        is_hidden = (
            parent.unseen
            or tag in _IGNORED_TAGS
            or "hidden" in attributes
            or "display:none" in style
        )
        parent_context = parent.place & ~_BOILERPLATE_MASK
        context = (
            _resolve_element_context(parent_context, tag, attributes)
            if starts_block
            else parent_context
        )
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        self.stack.append(
            _OpenElement(tag, context, in_link, is_hidden, len(self.blocks))
        )
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.n_open[tag]:
            element = self.stack[-1]
            if element.tag not in _INLINE_TAGS and not element.unseen:
                self.end_block()
            if element.place & _BOILERPLATE_MASK:
                self.chrome.append((element, len(self.blocks)))
            self.n_open[self.stack.pop().tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].unseen:
            self.pieces.append(data)
            if self.stack[-1].linked:
                self.linked_words += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)


def _mark_boilerplate(
    blocks: list[TextBlock], elements: list[tuple[_OpenElement, int]]
) -> list[TextBlock]:
    """Propagate each element's boilerplate flags to its blocks, up to its exclusive end index.

    Some sites wrap the whole page in a form or in a ``div`` named after its sidebar. Such a wrapper
    is not treated as boilerplate if it contains all the words, or most of them and the title.
    """
    cumulative_words = list(accumulate((block.words for block in blocks), initial=0))
    cumulative_titles = list(
        accumulate(
            (block.place & BlockContext.TITLE.value for block in blocks), initial=0
        )
    )
    flags = np.zeros(len(blocks), np.uint8)
    for (tag, context, *_, start), stop in elements:
        n_words = cumulative_words[stop] - cumulative_words[start]
        wraps_page = n_words == cumulative_words[-1] or (
            2 * n_words > cumulative_words[-1]
            and cumulative_titles[stop] > cumulative_titles[start]
        )
        if not wraps_page or (context & BlockContext.CHROME and tag != "form"):
            flags[start:stop] |= context & _BOILERPLATE_MASK
    return [
        block._replace(place=block.place | flag)
        for block, flag in zip(blocks, flags.tolist())
    ]


def extract_text_blocks(html: str | None) -> list[TextBlock]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _TextBlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    unclosed_elements = ((element, len(parser.blocks)) for element in parser.stack)
    return _mark_boilerplate(parser.blocks, [*parser.chrome, *unclosed_elements])


def _score_content_regions(
    unlinked_words: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Score each block by its position relative to the page's marked content region.

    Blocks score 1 inside the region, -1 outside it, and 0 if the page has none. Boilerplate always
    scores -2. The region is defined by the most specific marker that covers the title or more than
    a quarter of the unlinked, non-boilerplate words.
    """
    is_boilerplate = contexts & _BOILERPLATE_MASK > 0
    content_words = unlinked_words * ~is_boilerplate
    is_title = (contexts & int(BlockContext.TITLE) > 0) & ~is_boilerplate
    for marker in (BlockContext.ARTICLE, BlockContext.MAIN, BlockContext.CONTENT_NAME):
        in_region = contexts & int(marker) > 0
        if (
            content_words[in_region].sum() > content_words.sum() / 4
            or is_title[in_region].any()
        ):
            return np.select([is_boilerplate, in_region], [-2, 1], -1)
    return np.where(is_boilerplate, -2, 0)


def extract_block_features(blocks: list[TextBlock]) -> np.ndarray:
    """Return a page's feature matrix, with one row of ``FEATURES`` per block."""
    text_features = np.array(
        [(0, 0), *((block.words, block.link_density) for block in blocks), (0, 0)]
    )
    contexts = np.array([block.place for block in blocks], np.int64)
    region_scores = _score_content_regions(
        text_features[1:-1, 0] * (1 - text_features[1:-1, 1]), contexts
    )
    kind_flags = contexts[:, None] & np.array(_BLOCK_KINDS) > 0
    return np.column_stack(
        [
            text_features[1:-1],
            text_features[:-2],
            text_features[2:],
            region_scores,
            kind_flags,
        ]
    )
