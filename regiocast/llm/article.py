"""Select the text blocks that make up a page's article, using the site style tree."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from regiocast.llm.page_tree import (
    APART,
    HEADING,
    LOOSE,
    accumulate_from_root,
    template_hash,
)

# Minimum length for text marked as boilerplate to be the main content outside an article element.
_MARKED_CHARS = 100
# If the article is in paragraphs, loose text outside it is down-weighted unless it is unique on
# nearly every page.
_ALWAYS_NEW = 0.99
# Minimum word count for template text; shorter blocks may repeat across pages by chance.
_TEMPLATE_WORDS = 3


class Page(NamedTuple):
    """A parsed page: five per-node lists, two per-block lists and one line of text per block."""

    keys: list[int]
    parents: list[int]
    marks: list[int]
    is_article: list[bool]
    link_chars: list[int]
    owners: list[int]
    kinds: list[int]
    blocks: str


class NodeRating(NamedTuple):
    """A style tree node's importance, mean ``chars`` per page and site-wide template hashes."""

    importance: float
    chars: float
    template: Collection[int] = ()


@dataclass(frozen=True)
class PruningConfig:
    """Pruning settings, documented in :func:`regiocast.llm.extraction.extract_main_text`."""

    min_importance: float
    markup_weight: float

    def article(self, page: Page, style_tree: Mapping[int, NodeRating]) -> list[str]:
        """Return the article's text blocks. Nodes unique to this page default to importance 1."""
        if self.markup_weight == 1:
            page = page._replace(
                marks=[0] * len(page.keys), is_article=[False] * len(page.keys)
            )
        blocks = list(zip(page.owners, page.kinds, page.blocks.split("\n")))
        chars = [0] * len(page.keys)
        loose_chars = [0] * len(page.keys)
        for owner, kind, text in blocks:
            chars[owner] += len(text)
            loose_chars[owner] += len(text) * (kind == LOOSE)
        ratings = [
            style_tree.get(key) or NodeRating(1.0, size)
            for key, size in zip(page.keys, chars)
        ]
        importance = [
            rating.importance * max(1 - link_chars / max(size, 1), 0)
            for rating, size, link_chars in zip(ratings, chars, page.link_chars)
        ]

        main_path = self._spine(page, chars, ratings, importance)
        main_node = main_path[0]
        article_node = next((node for node in main_path if page.is_article[node]), None)
        in_content = _subtree_mask(
            page, main_node if article_node is None else article_node
        )
        if 2 * loose_chars[main_node] <= chars[main_node]:
            for node, score in enumerate(importance):
                if (
                    not in_content[node]
                    and loose_chars[node] == chars[node]
                    and score < _ALWAYS_NEW
                ):
                    importance[node] *= self.markup_weight
        path_nodes = set(main_path)
        marks = [
            mark * (node not in path_nodes) for node, mark in enumerate(page.marks)
        ]
        total_marks = accumulate_from_root(marks, page.parents)
        in_scope = _subtree_mask(page, article_node or 0)
        eligible = [
            is_in_scope and not mark for is_in_scope, mark in zip(in_scope, total_marks)
        ]
        content_nodes = self._staying(page, main_path, eligible, chars, importance)

        article_blocks = []
        keep_next = False
        next_kind = LOOSE
        for owner, kind, text in reversed(blocks):
            rating = ratings[owner]
            is_template = (
                bool(rating.template) and template_hash(text) in rating.template
            )
            if kind == HEADING:
                is_content_heading = in_content[owner] or not (
                    is_template or next_kind == HEADING
                )
                keep = owner in content_nodes or (
                    eligible[owner] and keep_next and is_content_heading
                )
            else:
                # If a node's text mostly repeats, the pages are near-duplicates of one another,
                # so repetition alone does not indicate boilerplate.
                is_mostly_unique = rating.importance >= self.min_importance
                is_boilerplate = (
                    is_template
                    and is_mostly_unique
                    and text.count(" ") + 1 >= _TEMPLATE_WORDS
                )
                if is_boilerplate:
                    continue
                keep = owner in content_nodes
            if keep:
                article_blocks.append(text)
            keep_next, next_kind = keep, kind
        return article_blocks[::-1]

    def _spine(
        self,
        page: Page,
        chars: list[int],
        ratings: list[NodeRating],
        importance: list[float],
    ) -> list[int]:
        """Return the path from the main content node up to the root.

        The main node has the most importance-weighted text, on this page and across the site.
        """
        marks, in_article = (
            accumulate_from_root(values, page.parents)
            for values in (page.marks, page.is_article)
        )
        has_article = any(
            is_article and not mark for is_article, mark in zip(page.is_article, marks)
        )

        def score_node(node: int) -> tuple[float, int]:
            too_short = chars[node] < _MARKED_CHARS and not in_article[node]
            if marks[node] and (has_article or too_short or marks[node] >= APART):
                return -1.0, 0
            prior = self.markup_weight ** (marks[node] + (not in_article[node]))
            return (
                prior * importance[node] * (chars[node] + ratings[node].chars),
                chars[node],
            )

        main_path = [max(range(len(chars)), key=score_node)]
        while main_path[-1]:
            main_path.append(page.parents[main_path[-1]])
        return main_path

    def _staying(
        self,
        page: Page,
        main_path: list[int],
        eligible: list[bool],
        chars: list[int],
        importance: list[float],
    ) -> set[int]:
        """Return the main node and the important ``eligible`` nodes on or off ``main_path``.

        Nodes on the path are scored individually; branches off it are scored by subtree.
        """
        sizes = [size * is_eligible for size, is_eligible in zip(chars, eligible)]
        weighted_sizes = [size * score for size, score in zip(sizes, importance)]

        def is_important(node: int) -> bool:
            return (
                eligible[node]
                and weighted_sizes[node] >= self.min_importance * sizes[node]
            )

        content_nodes = {main_path[0], *filter(is_important, main_path)}
        visited = set(main_path)
        for node in range(len(sizes) - 1, 0, -1):
            weighted_sizes[page.parents[node]] += weighted_sizes[node]
            sizes[page.parents[node]] += sizes[node]
        for node, parent in enumerate(page.parents):
            if parent in visited and node not in visited and is_important(node):
                visited.add(node)
                content_nodes.add(node)
        return content_nodes


def _subtree_mask(page: Page, root: int) -> list[int]:
    """Return a mask selecting ``root`` and its descendants."""
    return accumulate_from_root(
        [node == root for node in range(len(page.keys))], page.parents
    )
