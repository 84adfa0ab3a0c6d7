"""Parse a web page into a tree of layout nodes that contain text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# Block kinds: bare text directly inside a container, a paragraph-like element, or a heading.
LOOSE, PARAGRAPH, HEADING = range(3)
# Boilerplate scores, weakest first: a class or role contains a boilerplate word, a name has only
# boilerplate and layout words, or the element is hidden or has a boilerplate tag.
HINTED, NAMED, APART = 1, 2, 100


def _to_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Elements that define the page layout, and elements that only structure its text.
_CONTAINERS = _to_name_set(
    "div section article main nav header footer aside form menu dialog fieldset"
)
_TEXT_BLOCKS = _to_name_set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address details "
    "summary table caption thead tbody tfoot tr td th center hgroup legend"
)
_HEADINGS = _to_name_set("h1 h2 h3 h4 h5 h6")
# The open elements that each start tag implicitly closes. Any block element also closes a <p>.
_IMPLICITLY_CLOSES = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and words in a class, id or role, that identify an element as boilerplate.
_BOILERPLATE_TAGS = _to_name_set("nav footer aside menu dialog")
_BOILERPLATE_WORDS = _to_name_set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar "
    "masthead banner footer contentinfo copyright sidebar complementary widget related "
    "recommended cookie cookies consent gdpr notice alert alertdialog dialog modal popup "
    "newsletter subscribe signup login search ad ads advert adverts advertisement adsense sponsor "
    "sponsored promo share sharing social comment comments disqus reply replies"
)
# Neutral words that only describe an element's position or shape.
_LAYOUT_WORDS = _to_name_set(
    "site page global main primary secondary top bottom left right inner outer bar box block area "
    "section panel list item items links posts buttons slot thread form wrap wrapper container "
    "user reader"
)
_ARTICLE_WORDS = _to_name_set("article post entry story")
# Modifier classes describe an element's state or topic, not its role in the page.
_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|tag|category)[-_]\S*|\bwith(?:out)?[-_]\S*"
)

_ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|template|noscript|textarea|select|button|svg|iframe)(?=[\s>])"
    rf"{_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?][^<>]*+>)",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))"""
)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:=|\s*/?$|\s+[\w-]+=)|display:\s*none|aria-hidden=["']?true"""
)
_LETTERS_PATTERN = re.compile("[a-z]+")
_DIGITS = b"0123456789"


@dataclass(slots=True)
class Node:
    """A layout element.

    ``key`` hashes the host and the DOM path, so it is stable across a host's pages. ``mark`` is the
    boilerplate score.
    """

    key: int
    parent: int
    tag: str = "body"
    mark: int = 0
    in_article: bool = False
    children: Counter[str] = field(default_factory=Counter)
    link_chars: int = 0


class PageTree:
    """A parsed page: ``nodes`` with parents first, and ``blocks`` as (node index, kind, text)."""

    def __init__(self, html: str, host: str) -> None:
        self.nodes = [Node(fingerprint(host), parent=-1)]
        self.blocks: list[tuple[int, int, str]] = []
        self._open = [("body", 0)]
        self._open_counts: Counter[str] = Counter()
        self._text: list[str] = []
        self._last_titled = 0

        leading_text, *parts = _TOKEN_PATTERN.split(html)
        self._text.append(unescape(leading_text))
        in_link = False
        for closing, name, attributes, text in zip(*(parts[i::5] for i in range(1, 5))):
            tag = name and name.lower()
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                self._text.append(" ")
            elif tag in _TEXT_BLOCKS or tag in _CONTAINERS:
                self._end_block()
                in_link = in_link and not closing
                self._close(tag) if closing else self._start(tag, attributes.lower())
            elif tag == "hr":
                self._end_block()
            if text:
                self._text.append(unescape(text))
                if in_link:
                    self.nodes[self._open[-1][1]].link_chars += len(text.strip())
        self._end_block()

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            tag, index = self._open[-1]
            kind = (
                HEADING
                if tag in _HEADINGS
                else PARAGRAPH if tag in _TEXT_BLOCKS else LOOSE
            )
            self.blocks.append((index, kind, text))
        self._text.clear()

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        return tag

    def _close(self, tag: str) -> None:
        while self._open_counts[tag] and self._pop() != tag:
            continue

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] in ("p", *_IMPLICITLY_CLOSES.get(tag, ())):
            self._pop()
        index = self._open[-1][1]
        words, score = _parse_attributes(attributes) if attributes else ([], 0)
        if tag in _HEADINGS and score < APART:
            score = 0
        if tag in _CONTAINERS or score or (index == 0 and tag in ("td", "ul")):
            index = self._add_node(index, tag, words, score)
        self._open.append((tag, index))
        self._open_counts[tag] += 1
        if tag == "main" or (tag == "h1" and self.nodes[index].in_article):
            # Ancestors of the article title are not menus or forms, regardless of their names.
            while index > self._last_titled:
                node = self.nodes[index]
                node.mark, index = (
                    APART * (node.tag in ("aside", "footer")),
                    node.parent,
                )
            self._last_titled = self._open[-1][1]

    def _add_node(
        self, parent_index: int, tag: str, words: list[str], score: int
    ) -> int:
        parent = self.nodes[parent_index]
        label = ".".join([tag, *words[:2]])
        parent.children[label] += 1
        is_article = tag in ("article", "main") or not _ARTICLE_WORDS.isdisjoint(words)
        in_article = is_article or parent.in_article
        is_site_header = "header" in (tag, *words) and not in_article
        tag_scores = (
            HINTED * (tag == "form"),
            NAMED * is_site_header,
            APART * (tag in _BOILERPLATE_TAGS),
        )
        key = fingerprint(f"{label} {parent.children[label]}", parent.key)
        self.nodes.append(
            Node(key, parent_index, tag, max(score, *tag_scores), in_article)
        )
        return len(self.nodes) - 1


def _parse_attributes(attributes: str) -> tuple[list[str], int]:
    """Return the words in an element's classes, id and role, and its boilerplate score.

    Ids are often generated from headings (e.g. ``related-work``), so a partial match in an id
    does not count as ``HINTED``.
    """
    all_words = []
    score = APART * bool(_HIDDEN_PATTERN.search(attributes))
    for attribute, *value_groups in _NAME_ATTRIBUTE_PATTERN.findall(attributes):
        for name in _MODIFIER_PATTERN.sub("", "".join(value_groups)).split():
            words = _LETTERS_PATTERN.findall(name)
            all_words += words
            if not _BOILERPLATE_WORDS.isdisjoint(words):
                is_partial_match = any(
                    word not in _BOILERPLATE_WORDS
                    for word in set(words) - _LAYOUT_WORDS
                )
                score = max(
                    score, HINTED * (attribute != "id") if is_partial_match else NAMED
                )
    return all_words, score


def accumulate_from_root(values: Sequence[int], parents: Sequence[int]) -> list[int]:
    """Return, for each node, the sum of its own value and those of its ancestors."""
    sums = [values[0]]
    for value, parent in zip(values[1:], parents[1:]):
        sums.append(value + sums[parent])
    return sums


def template_hash(text: str) -> int:
    """Hash a block without its digits, so templated text matches regardless of dates and counts."""
    return xxh64_intdigest(text.encode().translate(None, _DIGITS), 1) >> 1


def fingerprint(text: str, seed: int = 0) -> int:
    """Return a hash that is stable across processes and fits a signed 64-bit column."""
    return xxh64_intdigest(text.encode(), seed) >> 1
