"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

The element with the highest sum of child densities anchors the article. The minimum density on its path to the body is
the threshold, and each subtree that meets the threshold contributes its own best element. Markup hints act as weights:
text marked as likely boilerplate is counted as link text in proportion to how far it is down-weighted.
"""

import math
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.page_hints import compute_content_weights
from tillhouse.llm.page_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Page,
    parse_page,
)

_LINK_CONTAINER_TAGS = CONTAINER_TAGS | {"ul", "ol", "dl", "table"}
_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article, minus menus, headers, footers, sidebars, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in document order; ``<br>`` also ends a block. Null pages and pages without an article yield empty text.
    Each page is parsed in full, without a shuffle, in time linear in its length.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.decode(errors="replace")) for html in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", apply_text_udf(extract_batch, "string", html_col))


def main_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    page = parse_page(html)
    blocks = groupby(
        _ArticleSelection(Densities(page, compute_content_weights(page))).runs(),
        key=lambda run: run[1],
    )
    lines = (
        " ".join("".join(text for _, _, text in runs).split()) for _, runs in blocks
    )
    return "\n".join(filter(None, lines))


def composite_density(
    n_chars: int,
    n_tags: int,
    n_link_chars: float,
    n_link_tags: int,
    page_link_ratio: float,
) -> float:
    """Return characters per tag, scaled up when links are rare in the element and down when common on the page."""
    if not n_chars:
        return 0.0
    n_tags = max(n_tags, 1)
    base = math.log(
        n_chars / max(n_chars - n_link_chars, 1) * n_link_chars
        + page_link_ratio * n_chars
        + math.e
    )
    return (
        n_chars
        / n_tags
        * math.log(n_chars / max(n_link_chars, 1) * n_tags / max(n_link_tags, 1), base)
    )


class Densities:
    """Per-element composite ``density`` and child density ``sums``, used to select content candidates."""

    def __init__(self, page: Page, weights: list[float]):
        self.page = page
        self.trust = weights
        self.elements = range(len(page.tags))
        is_link = [
            tag == "a" or weights[element] < 1 for element, tag in enumerate(page.tags)
        ]
        own_chars = page.own_chars()
        in_link = page.inherited(tag == "a" for tag in page.tags)
        own_prose = [
            0 if in_link[e] else own_chars[e] * weights[e] for e in self.elements
        ]
        self.prose = page.totals(own_prose)
        self.links = page.totals(
            own_chars[e] * weights[e] - own_prose[e] for e in self.elements
        )

        chars = page.totals(own_chars)
        tags = page.totals([1] * len(page.tags))
        link_tags = page.totals(is_link)
        link_ratio = max(chars[0] - self.prose[0], 1) / max(chars[0], 1)
        self.density = [
            composite_density(
                chars[e],
                tags[e] - 1,
                chars[e] - self.prose[e],
                link_tags[e] - is_link[e],
                link_ratio,
            )
            for e in self.elements
        ]
        # Treat an element's direct text as one additional child.
        self.sums = [
            composite_density(
                own_chars[e], 1, own_chars[e] - own_prose[e], 0, link_ratio
            )
            for e in self.elements
        ]
        for element in self.elements[1:]:
            self.sums[page.parents[element]] += (
                self.density[element] if self.prose[element] else 0
            )

        # Find the element with the highest density sum in each subtree, breaking ties by document order.
        self.best_below = list(self.elements)
        for element in self.elements[:0:-1]:
            candidates = (
                self.best_below[page.parents[element]],
                self.best_below[element],
            )
            self.best_below[page.parents[element]] = min(
                candidates, key=lambda e: (-self.sums[e], e)
            )
        self.threshold = min(
            self.density[element] for element in page.path(self.best_below[0])
        )

    def winners(self) -> set[int]:
        """Return the best element of each subtree whose path from the body never drops below the density threshold."""
        below_threshold = self.page.inherited(
            density < self.threshold for density in self.density
        )
        return {
            self.best_below[e]
            for e in self.elements
            if not below_threshold[e] and self.prose[e]
        }


class _ArticleSelection:
    """Expands the content candidates into an article, adding short titles, sections and lines that density misses."""

    def __init__(self, densities: Densities):
        self.densities = densities
        self.page = densities.page
        self.spans = densities.page.spans()
        self.paragraphs = self.page.totals(tag in _PROSE_TAGS for tag in self.page.tags)
        self.path = self.page.path(densities.best_below[0])
        on_path = set(self.path)
        self.dropped = self.page.inherited(
            e not in on_path and self._is_noise(e) for e in densities.elements
        )

    def runs(self) -> list[tuple[int, int, str]]:
        """Return the text runs from the article's first part to its last, excluding boilerplate."""
        if not self.densities.prose[0]:
            return []
        page, article_root = self.page, self._heart()
        blocks = list(self.densities.elements)
        for element in self.densities.elements[1:]:
            blocks[element] = (
                element
                if page.tags[element] in BLOCK_TAGS
                else blocks[page.parents[element]]
            )
        candidates = {blocks[e] for e in self.densities.winners()} | self._companions(
            article_root
        )
        parts = {
            e
            for e in candidates - set(self.path)
            if not self.dropped[e] and self._is_prose(e)
        }
        # The body also contains unrelated lines, so select all of it only if it has no parts or has direct text.
        if (
            article_root
            or not parts
            or any(
                not blocks[element] and text.strip() for element, _, text in page.runs
            )
        ):
            parts.add(article_root)
        else:
            parts.update(self.path[-2:-1])
        first = min(self.spans[part][0] for part in parts)
        last = max(self.spans[part][1] for part in parts)
        return [run for run in page.runs[first : last + 1] if not self.dropped[run[0]]]

    def _heart(self) -> int:
        """Return the article root: the ``<article>`` enclosing the best element, or else its nearest container.

        A ``<section>`` counts as a container only if it is a direct child of the body.
        """
        tags, parents = self.page.tags, self.page.parents
        container = next(
            e
            for e in self.path
            if tags[e] in CONTAINER_TAGS and (tags[e] != "section" or not parents[e])
        )
        return next(
            (element for element in self.path if tags[element] == "article"), container
        )

    def _companions(self, article_root: int) -> set[int]:
        """Return the title and the article root's siblings that are headings or paragraphs, or share its markup."""
        page = self.page
        parent = self.page.parents[article_root]
        titles = [
            e
            for e in range(article_root)
            if page.tags[e] == "h1" and not self.dropped[e]
        ]
        siblings = [e for e in self.densities.elements[1:] if page.parents[e] == parent]
        markup = page.tags[article_root], page.attributes[article_root]
        matches = {e for e in siblings if (page.tags[e], page.attributes[e]) == markup}
        return matches.union(
            titles[-1:],
            (
                e
                for e in siblings
                if not article_root or page.tags[e] in _PROSE_TAGS | {"section"}
            ),
        )

    def _is_prose(self, element: int) -> bool:
        """Return whether an element holds structured prose rather than a single line, such as a notice or credit."""
        is_structured = self.paragraphs[element] > 0 or self.page.has_several_blocks(
            self.spans[element]
        )
        return is_structured and self.densities.prose[element] > 0

    def _is_noise(self, element: int) -> bool:
        """Return whether an element is mostly links or has a lower content weight than the best element."""
        densities = self.densities
        tag = self.page.tags[element]
        parent = self.page.parents[element]
        # A link-heavy cell is a menu in a layout table, but a value in a data table.
        is_link_container = tag in _LINK_CONTAINER_TAGS and (
            tag != "td" or self.paragraphs[parent] > 0
        )
        is_link_list = (
            is_link_container and densities.links[element] > densities.prose[element]
        )
        return is_link_list or densities.trust[element] < densities.trust[self.path[0]]
