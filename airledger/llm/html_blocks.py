"""Parse HTML, including malformed markup, into visible text blocks, each linked to its element in the DOM tree."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|[!?/][^>]*>?)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and no valid code point needs more than seven.
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as page text.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Tags whose end tag may be omitted, mapped to (open tags they implicitly close, ancestor tags that stop the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. `names` holds its class, id, role and itemprop values; `number` is its index in document order."""

    number: int
    parent: "Element | None"
    tag: str
    names: str = ""
    hidden: bool = False
    in_link: bool = False


class Block(NamedTuple):
    """A block of whitespace-normalized text, its containing element, and the fraction that is link text."""

    text: str
    element: Element
    link_share: float


class Page(NamedTuple):
    """A parsed page: its elements (parents before children) and its text blocks in document order."""

    elements: list[Element]
    blocks: list[Block]


def parse_html(source: str) -> Page:
    """Parse a page into visible text blocks, decoding character references. A `<br>` also ends a block."""
    builder, pos = _PageBuilder(), 0
    while match := MARKUP.search(source, pos):
        if match.start() > pos:
            builder.add_text(source[pos : match.start()])
        pos, (closing_slash, tag, attributes) = match.end(), match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.close(tag)
        elif tag not in RAW_TEXT_END_PATTERNS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = RAW_TEXT_END_PATTERNS[tag].search(source, pos)
            pos = end_match.end() if end_match else len(source)
    builder.add_text(source[pos:])
    builder.end_block()
    return builder.page


class _PageBuilder:
    """Builds a Page by tracking open elements and inferring missing end tags, much as a browser does."""

    def __init__(self):
        self.page = Page([Element(0, None, "html")], [])
        self._top = self.page.elements[0]
        self._open_blocks = [self._top]
        self._open_tags = Counter()
        # Current block state: text fragments, link character count, and the elements containing visible text.
        self._parts = []
        self._linked = 0
        self._holders = set()

    def add_text(self, text: str) -> None:
        if self._top.hidden:
            return
        if "&" in text:
            text = html.unescape(OVERLONG_REFERENCE.sub("�", text))
        self._parts.append(text)
        if visible_chars := len(text.strip()):
            self._holders.add(self._top)
            self._linked += visible_chars * self._top.in_link

    def end_block(self) -> None:
        if self._holders:
            text = " ".join("".join(self._parts).split())
            container = self._holders.pop()
            element = (
                container
                if container.names and not self._holders
                else self._open_blocks[-1]
            )
            self.page.blocks.append(
                Block(text, element, min(1.0, self._linked / len(text)))
            )
            self._linked, self._holders = 0, set()
        self._parts = []

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head")
            or (attributes.endswith("/") and tag in SKIPPED_TAGS)
        ):
            return
        innermost = self._open_blocks[-1].tag
        if is_block and (
            innermost == "p"
            or (innermost in HEADINGS and (tag == "p" or tag in HEADINGS))
        ):
            self.close(innermost)
        if tag in IMPLIED_END_TAGS:
            self._close_sibling(*IMPLIED_END_TAGS[tag])
        names, hidden = _parse_attributes(attributes) if attributes else ("", False)
        parent = self._top
        hidden = (hidden and tag != "body") or tag in SKIPPED_TAGS or self._top.hidden
        self._top = Element(
            len(self.page.elements),
            parent,
            tag,
            names,
            hidden,
            tag == "a" or parent.in_link,
        )
        self.page.elements.append(self._top)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(self._top)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        elif self._open_blocks[-1] is self._top and tag != "a" and not self._top.hidden:
            # Closing an inline formatting tag that was opened before a block must not close that block.
            return
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            if self._top is self._open_blocks[-1]:
                self.end_block()
                self._open_blocks.pop()
            self._open_tags[self._top.tag] -= 1
            self._top = self._top.parent

    def _close_sibling(self, sibling_tags: set[str], scope_tags: set[str]) -> None:
        element = (
            self._top if any(self._open_tags[tag] for tag in sibling_tags) else None
        )
        while (
            element
            and element.tag not in sibling_tags
            and element.tag not in scope_tags
        ):
            element = element.parent
        if element and element.tag in sibling_tags:
            self.close(element.tag)


def _parse_attributes(source: str) -> tuple[str, bool]:
    """Return an element's space-separated class, id, role and itemprop values, and whether it is hidden."""
    attrs = {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in ATTRIBUTE.findall(source)
    }
    names = " ".join(
        attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
    )
    return names, "hidden" in attrs or bool(HIDDEN_STYLE.search(attrs.get("style", "")))
