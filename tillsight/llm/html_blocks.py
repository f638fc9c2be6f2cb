"""Parse a web page into a flat list of text blocks and their classification features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

# Word count and link density of a block and its two neighbours, followed by markup flags.
# "furniture" means boilerplate, and "bulk" means the main content container.
FEATURES = (
    *(
        "words",
        "link_density",
        "previous_words",
        "previous_link_density",
        "next_words",
        "next_link_density",
    ),
    *(
        "is_title",
        "is_paragraph",
        "in_furniture",
        "in_article",
        "outside_article",
        "in_bulk",
        "outside_bulk",
    ),
)

# HTML tags grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp script"
    " small span strike strong style sub sup svg time tt u var wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe label noframes noscript object script select style svg template textarea"
    " title video".split()
)
PARAGRAPH_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
SECTION_TAGS = frozenset("blockquote dl ol section ul".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Elements whose end tag may be omitted before one of these siblings.
SIBLING_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Keywords in a class, id or role attribute that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot"
    " footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup promo recommended related replies reply respond search share sharing side sidebar signup skip social"
    " sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Weight for text next to the title or inside a flagged article when scoring main content containers.
TITLED_WEIGHT = 4
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


def page_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return a page's block texts in document order, and a row of ``FEATURES`` for each.

    Every non-inline tag, including ``<br>``, ends a block. Character references are decoded and
    whitespace is collapsed to single spaces. Scripts, styles and hidden elements are skipped.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    blocks = parser.blocks
    _propagate_region_flags(parser.elements, blocks)
    has_article = any(
        block.element.article and not block.element.furniture for block in blocks
    )
    has_main_content = any(block.element.bulk for block in blocks)
    features = np.zeros((len(blocks), len(FEATURES)))
    if blocks:
        features[:, :2] = [(block.words, block.link_density) for block in blocks]
        features[1:, 2:4], features[:-1, 4:6] = features[:-1, :2], features[1:, :2]
        features[:, 6:] = [
            block.element.flags(has_article, has_main_content) for block in blocks
        ]
    return [block.text for block in blocks], features


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    box: _Element | None = None
    unseen: bool = False
    linked: bool = False
    furniture: bool = False
    article: bool = False
    bulk: bool = False
    holds_lead: bool = False
    prose: float = 0
    near_prose: float = 0

    def whole_article(self) -> _Element:
        """Return the enclosing ``article``, or else walk up the flagged article or list until it includes the title."""
        ancestors = [self]
        while ancestors[-1].tag != "article" and ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        if ancestors[-1].tag == "article":
            return ancestors[-1]
        return next(
            ancestor
            for ancestor in ancestors
            if ancestor.holds_lead or not ancestor.is_part()
        )

    def is_part(self) -> bool:
        return self.parent.article if self.article else self.tag in SECTION_TAGS

    def flags(self, has_article: bool, has_main_content: bool) -> tuple[bool, ...]:
        type_flags = self.tag == "h1", self.tag in PARAGRAPH_TAGS, self.furniture
        return (
            *type_flags,
            self.article,
            has_article and not self.article,
            self.bulk,
            has_main_content and not self.bulk,
        )


@dataclass
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element


class _BlockParser(HTMLParser):
    """Collect text blocks and their elements. An element's ``box`` is the closest non-inline element at or above it."""

    def __init__(self) -> None:
        super().__init__()
        self.current = _Element("")
        self.current.box = self.current
        self.elements = [self.current]
        self.blocks = []
        self.open_tags = Counter()
        self.pieces, self.linked_pieces = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS and not self.current.unseen:
            self._end_block()
        if tag in VOID_TAGS:
            return
        container = self.current.box
        if (
            container.tag in SIBLING_TAGS.get(tag, ())
            or container.tag == "p"
            and tag not in INLINE_TAGS
            and tag not in NON_CONTENT_TAGS
        ):
            self.handle_endtag(container.tag)
        parent, attributes = self.current, dict(attrs)
        keywords = (
            _extract_attribute_words(attributes)
            if attributes and tag not in ("html", "body")
            else frozenset()
        )
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
        )
        element = _Element(
            tag,
            parent,
            unseen=parent.unseen
            or tag in NON_CONTENT_TAGS
            or is_hidden
            and tag not in ("html", "body"),
            linked=parent.linked or tag == "a" and "href" in attributes,
            furniture=tag in BOILERPLATE_TAGS
            or tag == "form"
            or not keywords.isdisjoint(BOILERPLATE_WORDS),
            article=tag in ("article", "main")
            or not keywords.isdisjoint(ARTICLE_WORDS),
            holds_lead=tag in ("h1", "main"),
        )
        element.box = parent.box if tag in INLINE_TAGS else element
        self.elements.append(element)
        self.open_tags[tag] += 1
        self.current = element

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            if tag in ("p", "br") and not self.current.unseen:
                self._end_block()
            return
        closed_tag = None
        while closed_tag != tag:
            element = self.current
            if element.box is element and not element.unseen:
                if tag in INLINE_TAGS and tag != "a":
                    return
                self._end_block()
            closed_tag, self.current = element.tag, element.parent
            self.open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self.pieces.append(data)
            if self.current.linked:
                self.linked_pieces.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if words := "".join(self.pieces).split():
            link_density = min(
                1.0, len(" ".join(self.linked_pieces).split()) / len(words)
            )
            self.blocks.append(
                _Block(" ".join(words), len(words), link_density, self.current.box)
            )
        self.pieces, self.linked_pieces = [], []


def _extract_attribute_words(attributes: dict[str, str | None]) -> frozenset[str]:
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    return frozenset(
        word.lower()
        for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", attribute_text))
    )


def _propagate_region_flags(elements: list[_Element], blocks: list[_Block]) -> None:
    """Propagate the boilerplate, article and main content flags from elements to their descendants.

    The main content (``bulk``) is the container with the most non-link text in its nearest descendants,
    expanded to its enclosing article. A page whose text sits directly in the body has no such container.
    """
    root, *descendants = elements
    for block in blocks:
        block.element.prose += block.words * (1 - block.link_density)
    for element in reversed(descendants):
        element.parent.prose += element.prose
        element.parent.holds_lead |= element.holds_lead
    for element in descendants:
        # A form or "content-sidebar" element containing the title and most of the text is a page wrapper, not boilerplate.
        wraps_page = (
            element.holds_lead
            and element.tag not in BOILERPLATE_TAGS
            and 2 * element.prose > root.prose
        )
        element.furniture = (
            element.parent.furniture or element.furniture and not wraps_page
        )
        if element.tag == "h1" and element.parent.article and element.parent.furniture:
            # Treat the title as article content even when it is nested in the article's header.
            element.furniture, element.parent = (
                element.parent.parent.furniture,
                element.parent.parent,
            )
        element.article = (
            element.parent.article or element.article and not element.furniture
        )
    boosted_containers = {
        element.parent for element in descendants if element.tag == "h1"
    } | {node for node in descendants if node.article}
    for block in blocks:
        element, non_link_words = block.element, block.words * (1 - block.link_density)
        if not element.furniture:
            is_paragraph = (
                element.tag in PARAGRAPH_TAGS or element.prose == non_link_words
            )
            container = (element.parent or root).box if is_paragraph else element
            container.near_prose += non_link_words * (
                TITLED_WEIGHT if container in boosted_containers else 1
            )
            if container is not root:
                container.parent.box.near_prose += non_link_words / 2
    main_container = max(
        elements, key=lambda element: element.near_prose
    ).whole_article()
    main_container.bulk = main_container.tag not in ("", "html", "body")
    for element in descendants:
        element.bulk |= element.parent.bulk
