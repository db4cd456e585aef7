"""Derive features and weak training labels for the block labeller from a page's HTML markup."""

import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np

from airledger.llm.html_blocks import HEADINGS, Block, Element, Page

TAG_BITS = 32
PATH_BITS = 128
MAX_LINK_SHARE = 0.7

BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Class, id and role keywords that indicate menus, headers and footers, sidebars, notices, adverts, forms and comments.
BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu menubar topnav breadcrumb breadcrumbs crumbs pagination pager toolbar skip tags
    header masthead topbar footer foot contentinfo copyright legal byline meta
    sidebar side aside rail widget widgets complementary related recommended popular trending teaser share sharing social
    notice cookie cookies consent gdpr alert popup modal overlay dialog disclaimer paywall
    ad ads adv advert adverts advertisement advertising adsbygoogle banner promo promotion sponsor sponsored
    form search login signup subscribe subscription newsletter
    comment comments commentlist reply replies respond responses discussion disqus
    """.split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# A name such as "has-sidebar" or "category-social" describes the page, not the element.
MODIFIER_NAME_PATTERN = re.compile(r"\S*?\b(?:has|with|without|no|category|tag)[-_]\S*")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# These elements are part of the text flow, so their text is attributed to the enclosing container.
TEXT_TAGS = HEADINGS | frozenset(
    "a b blockquote dd dl dt em font i li ol p pre span strong ul".split()
)


class ElementFeatures(NamedTuple):
    """Features of an element's own tag and names. `tag_bits` hashes the tag; `bits` hashes the tag and names."""

    tag_bits: int
    bits: int
    furniture: bool
    header: bool
    content: bool
    main: bool


def extract_element_features(tag: str, names: str) -> ElementFeatures:
    """Extract features from an element's tag and its class, id and role names."""
    own_names = " ".join(
        name for name in names.split() if not MODIFIER_NAME_PATTERN.match(name)
    )
    words = {word.lower() for word in NAME_WORD_PATTERN.findall(own_names)}
    boilerplate_markers = (
        set()
        if tag in ("body", "main")
        else (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    )
    return ElementFeatures(
        tag_bits=1 << zlib.crc32(tag.encode()) % TAG_BITS,
        bits=sum(
            {1 << zlib.crc32(word.encode()) % PATH_BITS for word in (f"<{tag}", *words)}
        ),
        furniture=bool(boilerplate_markers),
        header=boilerplate_markers == {"header"},
        content=tag in ("article", "main") or bool(words & CONTENT_WORDS),
        main=tag == "main" or "main" in names.split(),
    )


class PageLayout:
    """A page with inherited features and content length per element. `feature_cache` is shared across pages."""

    def __init__(
        self, page: Page, feature_cache: dict[tuple[str, str], ElementFeatures]
    ):
        self.elements, self.blocks = page
        for key in {(element.tag, element.names) for element in self.elements}:
            if key not in feature_cache:
                feature_cache[key] = extract_element_features(*key)
        self._cues = [
            feature_cache[element.tag, element.names] for element in self.elements
        ]
        self._inherit()
        self._own_prose = [0] * len(self.elements)
        for block in filter(self._may_be_content, self.blocks):
            self._own_prose[self._containers[block.element.number].number] += len(
                block.text
            )
        self._prose = self._subtree_sums(self._own_prose)
        self._title = next(
            (
                b
                for b in self.blocks
                if b.element.tag == "h1" and self._may_be_content(b)
            ),
            None,
        )
        self._under_title = self._inside(self._title_scope())

    def paths(self) -> list[bytes]:
        """Return a hashed feature bitset per block, covering its own tag and the tags and names on its DOM path."""
        element_indices = (block.element.number for block in self.blocks)
        n_bytes = (TAG_BITS + PATH_BITS) // 8
        return [
            (self._path_bits[i] << TAG_BITS | self._cues[i].tag_bits).to_bytes(n_bytes)
            for i in element_indices
        ]

    def measures(self) -> list[tuple[float, ...]]:
        """Return numeric features per block: length, link density, DOM path flags and nearby content distribution."""
        rows = []
        total_length = max(1, self._prose[0])
        prev_container = None
        for block in self.blocks:
            index = block.element.number
            container = self._containers[index]
            flags = (
                self._furniture[index],
                self._content[index],
                self._under_title[index],
                block is self._title,
            )
            context_lengths = (
                self._prose[container.number],
                self._prose[(container.parent or container).number],
            )
            content_ratios = (
                length / total_length
                for length in (self._own_prose[container.number], *context_lengths)
            )
            rows.append(
                (
                    len(block.text).bit_length() / 8,
                    block.link_share,
                    container is prev_container,
                    *flags,
                    *content_ratios,
                )
            )
            prev_container = container
        return rows

    def weak_labels(self) -> np.ndarray:
        """Heuristically label the title and the best container's non-boilerplate blocks as main content."""
        in_container = self._inside(self._best_container())
        labels = (
            b is self._title
            or (in_container[b.element.number] and self._may_be_content(b))
            for b in self.blocks
        )
        return np.fromiter(labels, bool)

    def _may_be_content(self, block: Block) -> bool:
        is_link_list = block.link_share > MAX_LINK_SHARE and block.element.tag != "h1"
        return not is_link_list and not self._furniture[block.element.number]

    def _inherit(self) -> None:
        root = self.elements[0]
        self._path_bits, self._furniture, self._content, self._containers = (
            [0],
            [False],
            [False],
            [root],
        )
        is_wrapper = self._wrappers()
        in_article = [False]
        in_article_header = [False]
        for element, features in zip(self.elements[1:], self._cues[1:]):
            parent_index = element.parent.number
            is_boilerplate = features.furniture and not is_wrapper[element.number]
            # An article header is boilerplate, except for its headline.
            is_article_header = (
                features.header
                and (in_article[parent_index] or features.content)
                and not self._furniture[parent_index]
            )
            in_article_header.append(
                is_article_header
                or (in_article_header[parent_index] and not is_boilerplate)
            )
            is_headline = element.tag in HEADINGS and in_article_header[-1]
            in_article.append(
                in_article[parent_index] or element.tag == "article" or features.main
            )
            self._furniture.append(
                (is_boilerplate or self._furniture[parent_index]) and not is_headline
            )
            self._content.append(features.content or self._content[parent_index])
            self._path_bits.append(features.bits | self._path_bits[parent_index])
            self._containers.append(
                self._containers[parent_index] if element.tag in TEXT_TAGS else element
            )

    def _wrappers(self) -> list[bool]:
        """Flag elements that wrap the main content, so a name like "sidebar-left" cannot mark them as boilerplate."""
        own_text_lengths = [0] * len(self.elements)
        for block in self.blocks:
            own_text_lengths[block.element.number] += len(block.text) * (
                block.element.tag not in HEADINGS
            )
        text_lengths = self._subtree_sums(own_text_lengths)
        main_counts = self._subtree_sums(
            [element.tag == "main" for element in self.elements]
        )
        h1_counts = self._subtree_sums(
            [element.tag == "h1" for element in self.elements]
        )
        return [
            bool(
                main_counts[i]
                or (
                    2 * text_lengths[i] > text_lengths[0]
                    and h1_counts[i]
                    and not features.header
                )
            )
            for i, features in enumerate(self._cues)
        ]

    def _title_scope(self) -> Element | None:
        """Return the title's nearest ancestor with more content than the title and a subtitle would account for."""
        element = self._title and self._title.element.parent
        while element and element.parent and element.tag not in ("article", "main"):
            if self._prose[element.number] > 1.5 * len(self._title.text):
                break
            element = element.parent
        return element

    def _best_container(self) -> Element:
        """Return the container most likely to hold the main content.

        Elements are scored by the content directly in them or one level down, with a boost for content markers and
        title scope. The top-scoring element is expanded to its enclosing article or to include sibling sections.
        """
        scores = list(map(float, self._own_prose))
        for element in self.elements[1:]:
            scores[element.parent.number] += self._own_prose[element.number] / 2
        in_content_root = self._inside(self._declared_part() or self.elements[0])
        score_factors = zip(scores, in_content_root, self._content, self._under_title)
        weighted_scores = [
            score * eligible * (1 + 2 * is_content) * (1 + 7 * in_title_scope)
            for score, eligible, is_content, in_title_scope in score_factors
        ]
        best = ancestor = self.elements[int(np.argmax(weighted_scores))]
        while ancestor.parent and ancestor.tag != "article":
            ancestor = ancestor.parent
        return ancestor if ancestor.tag == "article" else self._widened(best)

    def _declared_part(self) -> Element | None:
        """Return the only `<article>` with content, falling back to the only such `<main>`, or None."""
        for tag in ("article", "main"):
            matches = [
                element
                for element in self.elements
                if element.tag == tag and self._prose[element.number]
            ]
            if len(matches) == 1:
                return matches[0]
        return None

    def _widened(self, container: Element) -> Element:
        """Expand the container to cover an article split into sibling sections with the same tag and names."""
        content_elements = (
            element for element in self.elements if self._prose[element.number]
        )
        sibling_counts = Counter(
            (element.parent, self._cues[element.number].bits)
            for element in content_elements
        )
        element = container
        while element.parent and element.parent.tag not in ("html", "body"):
            is_section = element.tag == "section" or element.names
            if (
                is_section
                and sibling_counts[element.parent, self._cues[element.number].bits] > 1
            ):
                if (
                    self._under_title[element.parent.number]
                    or not self._under_title[element.number]
                ):
                    container = element.parent
            elif self._prose[element.parent.number] > self._prose[element.number]:
                break
            element = element.parent
        return container

    def _subtree_sums(self, values: list) -> list:
        sums = list(values)
        for element in self.elements[:0:-1]:
            sums[element.parent.number] += sums[element.number]
        return sums

    def _inside(self, ancestor: Element | None) -> list[bool]:
        in_subtree = [ancestor is self.elements[0]]
        for element in self.elements[1:]:
            in_subtree.append(element is ancestor or in_subtree[element.parent.number])
        return in_subtree
