"""Test main text extraction on synthetic pages with known article content."""

import html
import math
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import prose
from tests.support import to_sorted_tuples
from tillhouse.llm.main_text import Densities, composite_density, main_text
from tillhouse.llm.page_tree import parse_page
from tillhouse.llm.queries import page_main_texts, read_corpus

BLOCKS = ["A title", prose(1, 90), "Short.", prose(2, 70), prose(3, 50)]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINK_LIST = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">{prose(number, 3)}</a>' for number in range(12))
    + "</ul>"
)
COMMENTS = "".join(
    f"<article><b>Reader</b><p>{prose(number, 200)}</article>" for number in range(5)
)
ARTICLE_WITHOUT_H1 = ARTICLE.replace("h1>", "h2>")
ARTICLE_BODY = ARTICLE.partition("</h1>")[2]
BYLINE_COMMENTS = "".join(
    f"<div><span>Reader {number} wrote:</span><p>{prose(number, 90)}</div>"
    for number in range(6)
)
LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1><nav>{LINK_LIST}</nav></header><main><article>{ARTICLE}</article>"
    f"<aside><p>{prose(4, 400)}</aside></main><footer>{prose(5, 30)}</footer>",
    "class names": f"<div id=cookieNotice>{prose(4, 40)}</div><div class='page has-sidebar'><div>{ARTICLE}"
    f'<div class="ad-slot">Buy now</div></div><div class="sidebar">{prose(5, 60)}</div></div>',
    "no hints": f"<div>{LINK_LIST}</div><div>{prose(4, 12)}</div><div><div>{ARTICLE}<div>More: {LINK_LIST}</div></div>"
    f"<div><h3>Other</h3>{LINK_LIST}</div></div><div>{prose(5, 10)} <a href=/>Home</a></div>",
    "table": f"<table><tr><td colspan=2>{prose(4, 5)}<tr><td>{LINK_LIST}<td>{ARTICLE}<tr><td>{prose(5, 9)}</table>",
    "long comments": f"<article>{ARTICLE}<section id='comments'>{COMMENTS}</section><form>Write back</form></article>",
    "one form": f"<FORM action=''><DIV>{LINK_LIST}</DIV><DIV>{ARTICLE}<P hidden>Unseen</DIV></FORM>",
    "misleading names": f"<div class='post comments-open'><div class=header><h1>{BLOCKS[0]}</h1></div><p>{BLOCKS[1]}"
    f"<h2 id=social-life>{BLOCKS[2]}</h2><pre><i class=comment>{BLOCKS[3]}</i></pre><p>{BLOCKS[4]}</div>"
    f"<div class=comments>{COMMENTS}</div>",
    "teasers": f"<main><article>{ARTICLE}</article><article><p>{prose(4, 120)}</article></main><p>{prose(5, 900)}",
    "bare lines": f"<div>{LINK_LIST}</div><div>{'<br>'.join(BLOCKS)}</div>",
    "two regions": f"<div><h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}<p>{BLOCKS[2]}</div><div>{LINK_LIST}</div>"
    f"<div><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div>",
    "a tag among the classes": f"<div>{LINK_LIST}</div><article class='post tag-social'>{ARTICLE_WITHOUT_H1}</article>",
    "a named wrapper": f"<div class='content has-sidebar'>{ARTICLE_WITHOUT_H1}<p class=sidebar>{prose(4, 80)}</div>",
    "a form without a main title": f"<div>{prose(4, 20)}</div><form>{LINK_LIST}<div>{ARTICLE_WITHOUT_H1}</div></form>",
    "the body in a widget": f"{LINK_LIST}<div><h1>{BLOCKS[0]}</h1><div class=widget-container>{ARTICLE_BODY}</div></div>",
    "a widget per paragraph": ARTICLE.replace("<p>", "<div class=widget><p>").replace(
        "</p>", "</div>"
    ),
    "unnamed comments": f"<div>{ARTICLE}</div><div>{COMMENTS.replace('article>', 'div>')}</div>",
    "signed comments": f"<div>{ARTICLE_WITHOUT_H1}<div>{BYLINE_COMMENTS}</div></div>",
    "comments under a heading": f"<div>{ARTICLE}</div><div><h3>Your say</h3>{BYLINE_COMMENTS}</div>",
    "a menu left open": f"<nav>{LINK_LIST}<article>{ARTICLE}</article>",
    "named parts": f"<div class=entry-header><h2>{BLOCKS[0]}</h2></div><p>{BLOCKS[1]}<p>{BLOCKS[2]}"
    f"<section id=social-history><p>{BLOCKS[3]}</section><p>{BLOCKS[4]}",
    "announced comments": f"<div>{ARTICLE}<h3>2 Responses</h3><p>{prose(4, 300)}<p>{prose(5, 300)}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>if (a<b) s='</p>'</script></head>"
    assert (
        main_text(f"{head}<body><!-- <p>old</p> -->{LAYOUTS[layout]}").split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize("tag", ["section", "div"])
@pytest.mark.parametrize("around", ["", LINK_LIST], ids=["alone", "among links"])
def test_keeps_short_sections_adjacent_to_long_section(tag, around):
    sections = [
        ["A title", prose(1, 8)],
        [prose(number, 90) for number in range(12)],
        [prose(2, 30), "The end."],
    ]
    markup = "".join(f"<{tag}><p>{'<p>'.join(blocks)}</{tag}>" for blocks in sections)
    assert main_text(f"{around}<div>{markup}</div>{around}").split("\n") == sum(
        sections, []
    )


def test_numbered_steps_are_not_classified_as_comments():
    steps = [
        block for number in range(3) for block in (f"Step {number}", prose(number, 60))
    ]
    markup = "".join(
        f"<div><b>{label}</b><p>{text}</div>"
        for label, text in zip(steps[::2], steps[1::2], strict=True)
    )
    assert (
        main_text(f"{LINK_LIST}<div>{ARTICLE}</div><div>{markup}</div>").split("\n")
        == BLOCKS + steps
    )


def test_inline_elements_are_not_removed_by_class_name():
    sentence = '<p>The drug is <span class="search-highlight">not</span> safe'
    assert main_text(f"<article>{ARTICLE}{sentence}</article>").endswith(
        "\nThe drug is not safe"
    )


@pytest.mark.parametrize("seed", range(20))
def test_densities_and_selected_nodes_match_recursive_reference(seed):
    rng, nodes = random.Random(seed), []

    def build_tree(depth):
        node = {
            "number": len(nodes),
            "tag": "div" if depth else rng.choice("ppa"),
            "text": "",
            "children": [],
        }
        nodes.append(node)
        if depth:
            node["children"] = [
                build_tree(rng.randrange(depth)) for _ in range(rng.randint(2, 4))
            ]
        else:
            node["text"] = "x" * rng.randint(5, 400 if node["tag"] == "p" else 30)
        return node

    def render_html(node):
        return "".join(
            f"<{child['tag']}>{child['text']}{render_html(child)}</{child['tag']}>"
            for child in node["children"]
        )

    def subtree(node):
        return [
            node,
            *(
                descendant
                for child in node["children"]
                for descendant in subtree(child)
            ),
        ]

    def count_chars(node, tags):
        return sum(
            len(descendant["text"])
            for descendant in subtree(node)
            if descendant["tag"] in tags
        )

    def density(node):
        tags = [descendant["tag"] for descendant in subtree(node)[1:]]
        link_ratio = max(count_chars(body, "a"), 1) / count_chars(body, "pa")
        return composite_density(
            count_chars(node, "pa"),
            len(tags),
            count_chars(node, "a"),
            tags.count("a"),
            link_ratio,
        )

    def density_sum(node):
        return sum(
            density(child)
            for child in node["children"] or [node]
            if count_chars(child, "p")
        )

    def select_content_nodes(node):
        if density(node) < threshold or not count_chars(node, "p"):
            return set()
        return {max(subtree(node), key=density_sum)["number"]}.union(
            *map(select_content_nodes, node["children"])
        )

    body = build_tree(5)
    threshold = min(
        density(node) for node in nodes if max(nodes, key=density_sum) in subtree(node)
    )
    actual = Densities(parse_page(render_html(body)), [1.0] * len(nodes))
    assert actual.sums == pytest.approx([density_sum(node) for node in nodes])
    assert (actual.threshold, actual.winners()) == (
        pytest.approx(threshold),
        select_content_nodes(body),
    )


def test_density_extracts_sample_articles_without_semantic_hints(larger_sample_dir):
    pages = pq.read_table(f"{larger_sample_dir}/pages.parquet")["html"].to_pylist()
    stripped_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)\b[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    n_matches = sum(
        main_text(stripped) == main_text(page)
        for stripped, page in zip(stripped_pages, pages, strict=True)
    )
    assert n_matches >= 0.98 * len(pages)


def test_density_matches_published_formula_and_penalizes_links():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(5 * 2, base)
    )
    assert composite_density(100, 4, 0, 0, 0.25) > composite_density(
        100, 4, 20, 2, 0.25
    )
    assert composite_density(100, 4, 100, 4, 0.25) == 0


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        ("just text, 1 < 2", "just text, 1 < 2"),
        (
            "<p> a &amp;lt;\n\t b&#x21; <i>c</i>d <a title='x > y'>e</a> </p></b></div><p>&eacute;",
            "a &lt; b! cd e\né",
        ),
        ("<p>cut off<a href='", "cut off"),
        ("<p>kept<script>never closed <p>lost", "kept"),
        (f"<p>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>line" * 20_000, "\n".join(["line"] * 20_000)),
    ],
    ids=lambda value: value[:20],
)
def test_handles_malformed_and_large_html(markup, text):
    assert main_text(markup) == text


def test_sample_page_text_matches_article_element(spark, larger_sample_dir):
    expected = []
    for page in read_corpus(spark, larger_sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page.html, re.DOTALL)[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_sorted_tuples(page_main_texts(spark, larger_sample_dir)) == sorted(
        expected
    )


def test_preserves_null_empty_and_duplicate_pages(spark, odd_corpus_dir):
    assert to_sorted_tuples(page_main_texts(spark, odd_corpus_dir)) == [
        (None, "v", "Short & plain.", 14),
        (1, None, "", 0),
        (2, "u", "", 0),
        (2, "u", "", 0),
    ]
