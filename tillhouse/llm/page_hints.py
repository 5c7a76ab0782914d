"""Derive per-element content weights from markup, indicating how likely the text is to belong to the article.

Tags have fixed semantics, so menus, footers, controls and hidden elements get zero weight. Classes, ids and forms are
often misleading, so they only reduce the weight, never apply to inline elements, and are ignored when they cover nearly
all of the page's prose.
"""

import re
from collections import Counter

from tillhouse.llm.page_tree import BLOCK_TAGS, CONTAINER_TAGS, HEADING_TAGS, Page

# Each boilerplate signal multiplies an element's content weight by this factor.
BOILERPLATE_WEIGHT = 0.1

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer menu dialog button select template svg canvas video audio".split()
)
_COMMENT_WORDS = frozenset("comment comments reply replies".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar search "
    "header masthead footer contentinfo copyright sidebar aside complementary widget related share social "
    "notice alert cookie cookies consent popup modal dialog newsletter subscribe signup login".split()
)
# Names with these prefixes describe an element's features or topic rather than its role, as in "has-sidebar".
_MODIFIER_WORDS = frozenset("has with without no tag category".split())
# A header whose name includes one of these words belongs to the article.
_ARTICLE_WORDS = frozenset("article content entry post section story".split())
# Names are ignored if they cover more than this multiple of the unflagged prose. Comments get a higher ratio because
# they are often longer than the article.
_LAYOUT_RATIO, _COMMENTS_RATIO = 4, 100
_COMMENT_MARKERS = frozenset(["reader comments"])
_MAX_BYLINE_LENGTH = 60

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-]) | display\s*:\s*none | visibility\s*:\s*hidden""",
    re.IGNORECASE | re.VERBOSE,
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"((reader|user)s? )?comments( \(\d+\))?|\d+ (comments?|repl(y|ies)|responses?)|leave a (comment|reply)",
    re.IGNORECASE,
)
_BYLINE_PATTERN = re.compile(r"\b(said|says|wrote|ago)\W*$", re.IGNORECASE)
_STEP_OR_QUESTION_PATTERN = re.compile(
    r"^(step|part|tip|chapter|day|no\.)?\W*\d{1,3}\b(?![/-])|\?$", re.IGNORECASE
)


def compute_content_weights(page: Page) -> list[float]:
    """Return a weight from 0 to 1 for each element, where 1 means no boilerplate signal applies."""
    title_counts = page.totals(tag in ("h1", "main") for tag in page.tags)
    excluded = page.inherited(_flag_excluded_by_tag(page, title_counts))
    outside = _flag_outside_article(page, title_counts, excluded)
    comments = _find_unlabeled_comments(page, title_counts)
    own_names = [
        names | _COMMENT_MARKERS if element in comments else names
        for element, names in enumerate(_find_boilerplate_names(page, title_counts))
    ]

    inherited_names = page.inherited(own_names)
    in_link = page.inherited(tag == "a" for tag in page.tags)
    chars_by_names = Counter({frozenset(): 0})
    for element, n_chars in enumerate(page.own_chars()):
        if not (excluded[element] or outside[element] or in_link[element]):
            chars_by_names[inherited_names[element]] += n_chars
    dominant_names = max(chars_by_names, key=chars_by_names.get)
    ratio = (
        _COMMENTS_RATIO
        if _COMMENT_WORDS.intersection(_words(" ".join(dominant_names)))
        else _LAYOUT_RATIO
    )
    ignored_names = (
        dominant_names
        if chars_by_names[dominant_names] > ratio * chars_by_names[frozenset()]
        else frozenset()
    )
    signals = zip(excluded, outside, inherited_names, strict=True)
    return [
        (
            0.0
            if is_excluded
            else BOILERPLATE_WEIGHT ** (is_outside + (not names <= ignored_names))
        )
        for is_excluded, is_outside, names in signals
    ]


def _words(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]


def _flag_excluded_by_tag(page: Page, title_counts: list[float]) -> list[bool]:
    article_flags = [tag in ("article", "main") for tag in page.tags]
    excluded = []
    in_article = page.inherited(article_flags)
    # An unclosed <nav> or <header> wraps the rest of the page, including the article.
    wraps_article = page.totals(
        is_article and title_counts[element] > 0
        for element, is_article in enumerate(article_flags)
    )
    for element, (tag, attributes) in enumerate(
        zip(page.tags, page.attributes, strict=True)
    ):
        is_article_header = tag == "header" and (
            in_article[element] or title_counts[element] and page.parents[element]
        )
        is_exempt = (
            is_article_header or tag in ("nav", "header") and wraps_article[element]
        )
        excluded.append(
            tag in _BOILERPLATE_TAGS
            and not is_exempt
            or bool(attributes and _HIDDEN_PATTERN.search(attributes))
        )
    return excluded


def _flag_outside_article(
    page: Page, title_counts: list[float], excluded: list[bool]
) -> list[bool]:
    """Flag elements that are neither inside nor an ancestor of the ``<article>`` containing the title.

    Falls back to ``<main>``, and flags nothing if the page has neither.
    """
    for root_tag in ("article", "main"):
        is_root = [
            tag == root_tag and title_counts[e] > 0 and not excluded[e]
            for e, tag in enumerate(page.tags)
        ]
        if any(is_root):
            relations = zip(page.inherited(is_root), page.totals(is_root), strict=True)
            return [
                not (in_root or contains_root) for in_root, contains_root in relations
            ]
    return [False] * len(page.tags)


def _find_boilerplate_names(
    page: Page, title_counts: list[float]
) -> list[frozenset[str]]:
    """Return each element's class, id and role names that indicate boilerplate."""
    # In code blocks and headings, names such as "comment" or "header" describe the text rather than the layout.
    in_code_or_heading = page.inherited(
        tag in ("pre", "code") or tag in HEADING_TAGS for tag in page.tags
    )
    names = []
    for element, (tag, attributes) in enumerate(
        zip(page.tags, page.attributes, strict=True)
    ):
        matches = set()
        if tag in BLOCK_TAGS and not in_code_or_heading[element]:
            candidates = (
                re.findall(
                    r"""[^\s"']+""",
                    " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)),
                )
                if attributes
                else ()
            )
            matches = {
                name for name in candidates if _is_boilerplate_name(_words(name), tag)
            }
            matches |= {"<form>"} if tag == "form" else set()
        is_masthead = not page.parents[element] and {
            "header",
            "masthead",
            "banner",
        } & set(_words(" ".join(matches)))
        names.append(
            frozenset(matches if is_masthead or not title_counts[element] else ())
        )
    return names


def _is_boilerplate_name(words: list[str], tag: str) -> bool:
    keywords = _BOILERPLATE_WORDS.intersection(words) - (
        {"header"} if _ARTICLE_WORDS.intersection(words) else set()
    )
    # A section is often named after its heading, as in "social-history".
    is_heading_slug = (
        tag == "section"
        and len(keywords) < len(words)
        and not keywords & (_COMMENT_WORDS | {"related"})
    )
    return bool(keywords) and words[0] not in _MODIFIER_WORDS and not is_heading_slug


def _find_unlabeled_comments(page: Page, title_counts: list[float]) -> set[int]:
    """Find comment elements: a heading such as "3 comments" and its later siblings, or repeated entries with bylines.

    Repeated entries in the title's container may be article content, so there they must be ``<article>`` elements or
    start with an explicit byline.
    """
    spans = page.spans()
    tags = page.tags
    parents = page.parents
    title = next(
        (
            element
            for level in ("h1", "h2")
            for element, tag in enumerate(tags)
            if tag == level
        ),
        0,
    )
    paragraph_counts = page.totals(tag == "p" for tag in tags)
    title_container = next(
        (element for element in page.path(title) if paragraph_counts[element] > 1), 0
    )
    in_title_container = page.inherited(
        element == title_container for element in range(len(tags))
    )
    lines = [text.strip() for _, _, text in page.runs]
    comments = set()
    comment_parents = set()
    entry_groups = {}
    for element, (first, last) in enumerate(spans):
        if element <= title or first > last or title_counts[element]:
            continue
        lead_element = page.runs[first][0]
        line = lines[first]
        if (
            parents[element] in comment_parents
            or tags[element] in HEADING_TAGS
            and _COMMENTS_HEADING_PATTERN.fullmatch(line)
        ):
            comment_parents.add(parents[element])
            comments.add(element)
        elif (
            tags[element] in CONTAINER_TAGS | {"li"}
            and len(line) <= _MAX_BYLINE_LENGTH
            and tags[lead_element] not in HEADING_TAGS
        ):
            may_be_author = (
                not in_title_container[element]
                and tags[lead_element] != "p"
                and not _STEP_OR_QUESTION_PATTERN.search(line)
            )
            is_candidate = (
                tags[element] == "article"
                or _BYLINE_PATTERN.search(line)
                or may_be_author
            )
            if is_candidate and page.has_several_blocks((first, last)):
                entry_groups.setdefault(
                    (parents[element], tags[element], tags[lead_element]), []
                ).append(element)
    for group in (group for group in entry_groups.values() if len(group) > 1):
        preceding = group[0] - 1
        comments.update(
            group,
            (
                [preceding]
                if preceding > title and tags[preceding] in HEADING_TAGS
                else []
            ),
        )
    return comments
