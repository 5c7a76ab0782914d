"""Fault-tolerant HTML parser that builds an element tree from arbitrarily malformed markup."""

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from typing import TypeVar

Mark = TypeVar("Mark", bool, frozenset)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "body main article section div center td nav aside header footer form".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "p br hr pre blockquote address ul ol li dl dt dd menu table caption thead tbody tfoot tr th "
        "figure figcaption details summary dialog fieldset legend hgroup".split()
    )
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# End tag patterns for raw text elements, whose content is neither markup nor visible text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noembed noframes".split()
}
# For elements with optional end tags: start tag -> (open tags it implicitly closes, scope boundary tags).
_IMPLIED_END_TAG_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)


@dataclass
class Page:
    """A parsed page: its elements as parallel lists in document order (body first), and the text runs between tags.

    Each run is ``(element, block, text)``. Runs not separated by a block-level tag share a block number.
    """

    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    runs: list[tuple[int, int, str]] = field(default_factory=list)

    def path(self, element: int) -> list[int]:
        """Return the element followed by its ancestors, up to the body."""
        path = [element]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path

    def totals(self, values: Iterable[float]) -> list[float]:
        """Sum the per-element ``values`` over each element's subtree."""
        totals = list(values)
        for element in range(len(totals) - 1, 0, -1):
            totals[self.parents[element]] += totals[element]
        return totals

    def inherited(self, flags: Iterable[Mark]) -> list[Mark]:
        """Combine each element's flag or set with those of its ancestors, by logical OR or set union."""
        flags = list(flags)
        for element, parent in enumerate(self.parents):
            flags[element] = (
                flags[element] | flags[parent] if flags[element] else flags[parent]
            )
        return flags

    def own_chars(self) -> list[int]:
        """Return the length of the text directly inside each element, excluding its descendants."""
        char_counts = [0] * len(self.tags)
        for element, _, text in self.runs:
            char_counts[element] += len(text.strip())
        return char_counts

    def spans(self) -> list[tuple[float, float]]:
        """Return the first and last non-blank run index in each element's subtree, or ``(inf, -inf)`` if none."""
        first_runs = [math.inf] * len(self.tags)
        last_runs = [-math.inf] * len(self.tags)
        for run_index, (element, _, text) in enumerate(self.runs):
            if text.strip():
                first_runs[element], last_runs[element] = (
                    min(first_runs[element], run_index),
                    run_index,
                )
        for element in range(len(first_runs) - 1, 0, -1):
            parent = self.parents[element]
            first_runs[parent], last_runs[parent] = min(
                first_runs[parent], first_runs[element]
            ), max(last_runs[parent], last_runs[element])
        return list(zip(first_runs, last_runs, strict=True))

    def has_several_blocks(self, span: tuple[float, float]) -> bool:
        return span[0] < span[1] and self.runs[span[0]][1] != self.runs[span[1]][1]


def parse_page(html: str) -> Page:
    """Parse HTML, dropping comments, scripts and styles. Missing end tags are implied and unmatched ones ignored."""
    page, stack, depths_by_tag = Page(), [0], {}
    position = block = 0

    def find_innermost_depth(tags: set[str]) -> int:
        return max(
            (depths_by_tag[tag][-1] for tag in tags if depths_by_tag.get(tag)),
            default=0,
        )

    def close_to_depth(depth: int) -> None:
        while depth and len(stack) > depth:
            depths_by_tag[page.tags[stack.pop()]].pop()

    while position < len(html):
        markup = _MARKUP_PATTERN.search(html, position)
        start, end = markup.span() if markup else (len(html), len(html))
        if start > position:
            page.runs.append((stack[-1], block, _decode_entities(html[position:start])))
        position = end
        if (
            not markup
            or not markup["tag"]
            or (tag := markup["tag"].lower()) in _DOCUMENT_TAGS
        ):
            continue
        block += tag in BLOCK_TAGS
        if markup["end"]:
            close_to_depth(find_innermost_depth({tag}))
        elif tag in _RAW_TEXT_END_PATTERNS:
            if not markup["attributes"].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        else:
            if tag in BLOCK_TAGS and tag != "br":
                close_to_depth(find_innermost_depth({"p"}))
            if tag in _IMPLIED_END_TAG_RULES and (
                depth := find_innermost_depth(_IMPLIED_END_TAG_RULES[tag][0])
            ) > find_innermost_depth(_IMPLIED_END_TAG_RULES[tag][1]):
                close_to_depth(depth)
            page.tags.append(tag)
            page.attributes.append(markup["attributes"])
            page.parents.append(stack[-1])
            if tag not in _VOID_TAGS and (
                tag == "a" or not markup["attributes"].endswith("/")
            ):
                depths_by_tag.setdefault(tag, []).append(len(stack))
                stack.append(len(page.tags) - 1)
    return page


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Overlong numeric references are replaced first: Python refuses to parse integers with thousands of digits, and
    they are not valid code points anyway.
    """
    return (
        unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
