"""Tests for main text extraction from synthetic sites, using entropy with and without markup hints."""

import math
import re
import time
from collections import Counter, defaultdict
from html import unescape

import pandas as pd
import pytest

from regiocast.llm.extraction import extract_main_text, site_style_tree
from regiocast.llm.page_tree import PageTree
from regiocast.llm.queries import page_main_texts
from tests.llm.made_up import collect_by_id, replace_words, pages, generate_text
from tests.support import sample_dir


def extract_texts_by_id(spark, rows, **kwargs):
    result = collect_by_id(extract_main_text(pages(spark, rows), **kwargs), "page_id")
    return {page_id: row.text for page_id, row in result.items()}


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>&lt;f&gt; &amp;amp; &#233;",
            ["a bc d e", "<f> &amp; é"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><P title="a>b">d',
            ["d"],
        ),
        ("1 < 2 > 0</div><ul><li>a<li>b</ul>c<hr>d", ["1 < 2 > 0", "a", "b", "c", "d"]),
        ("<svg/>a<style>b", ["a"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [text for *_, text in PageTree(html, "host").blocks] == blocks


@pytest.mark.parametrize(
    "piece", ["<div>x", "<a b='", "<", "<!", "</p>", "<script ", "<main>"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start = time.process_time()
    PageTree(piece * 50_000, "host")
    assert time.process_time() - start < 10


def test_entropy_removes_boilerplate_without_markup_hints(spark):
    def make_page(seed, host):
        return (
            f"<div><div>{generate_text(host, 60)}</div><div><h2>{generate_text(seed, 4)}</h2></div>"
            f"<div><p>{generate_text(f'own {seed}', 25)}</p><p>The end.</p></div>"
            f"<div><p>{generate_text(f'side {host}', 40)}</p><div>{generate_text(seed + 0.5, 2)}</div></div>"
            f"<div>Visitor {seed} since 1999</div></div>"
        )

    rows = [
        (i, f"https://www.{i % 2}.example/{i}", make_page(i, i % 2))
        for i in range(2, 14)
    ]
    rows += [(i, "http://0.example:80/copy", rows[0][2]) for i in range(100, 160)]
    actual = extract_texts_by_id(spark, rows, markup_weight=1.0)
    for i in range(2, 14):
        assert (
            actual[i]
            == f"{generate_text(i, 4)}\n\n{generate_text(f'own {i}', 25)}\n\nThe end."
        )
    assert actual[100] == actual[2]


def test_markup_hints_remove_boilerplate_missed_by_entropy(spark):
    html = (
        "<body><form><div class='has-sidebar'><header><h1>Site</h1></header><nav>Menu</nav>"
        "<div id=cookie-bar>Accept</div><div>Stray words</div>"
        "<article class='post tag-social'><header><h1>Title</h1></header><p>First part."
        "<div class='ad slot'>Buy now, because this advert is longer than the article</div>"
        "<div><a href=/a>More</a> <a href=/b>links</a></div><p hidden>Unseen</p>"
        "<section><p>Second <a href=/c>linked</a> part.</p><p>First part.</p></section></article>"
        f"<section class=comments><article>{generate_text(0, 200)}</article></section>"
        "<aside>Related</aside><footer>Imprint</footer></div></form>"
    )
    rows = [
        (1, "http://a.example/", html),
        (2, None, html),
        (3, "::", None),
        (4, "", ""),
    ]
    rows += [
        (5, "http://b.example/", "<nav>Only a menu</nav>"),
        (6, None, generate_text(1, 50_000)),
    ]
    article = "Title\n\nFirst part.\n\nSecond linked part.\n\nFirst part."
    assert extract_texts_by_id(spark, rows) == {
        1: article,
        2: article,
        3: "",
        4: "",
        5: "",
        6: rows[-1][2],
    }


TEMPLATE = "".join(
    f"<div>{generate_text(f'template {i}', 5 + 9 * i)}</div>" for i in range(12)
)
NOTICES = "<p>We use cookies to serve you.</p>", "<p>Copyright 2020 by the site.</p>"
# Maps each synthetic layout (title and two paragraphs) to the heading between the paragraphs, if any.
LAYOUTS = {
    TEMPLATE + "<div>{0}</div><div>{1}</div><div>{2}</div>" + TEMPLATE: None,
    '<div class="content-sidebar-wrap"><article><h2>{0}</h2><p>{1}<p>{2}</article>'
    '<div class="sidebar">{other}</div></div>': None,
    '<form id="aspnetForm"><div id="menu">{other}</div>'
    '<div id="content"><h2>{0}</h2><p>{1}<p>{2}</div></form>': None,
    '<article><h1>{0}</h1><p>{1}<section id="related-work"><p>{2}</section></article>': None,
    '<article><h1>{0}</h1><p>{1}<h2 id="social-history">History</h2><p>{2}</article>': "History",
    '<article><header><h1 class="entry-title"><a href="/a">{0}</a></h1></header>'
    '<div class="entry-content"><p>{1}<p>{2}</div></article>': None,
    '<div><h1>The site</h1></div><div><h1>{0}</h1><p>{1}<h2 id="method">How we did it</h2><p>{2}'
    '</div><div id="comments"><p>{other}</div>': "How we did it",
    f"<div><h1>{{0}}</h1>{NOTICES[0]}<p>{{1}}</p><p>{{2}}</p>{NOTICES[1]}</div>": None,
}


def test_extracts_exact_article_text_from_all_layouts(spark):
    rows, expected = [], {}
    for site, (layout, heading) in enumerate(LAYOUTS.items()):
        for page_id in range(10 * site, 10 * site + 10):
            title, first, second = (
                generate_text(f"{page_id} {size}", size) for size in (4, 40, 12)
            )
            html = layout.format(title, first, second, other=generate_text(page_id, 90))
            rows.append((page_id, f"http://{site}.example/{page_id}", html))
            expected[page_id] = "\n\n".join(
                filter(None, [title, first, heading, second])
            )
    assert extract_texts_by_id(spark, rows) == expected


def test_near_duplicate_articles_are_not_boilerplate_and_ties_select_first_article(
    spark,
):
    blocks = [generate_text(f"block {i}", 30) for i in range(6)]
    rows = []
    expected = {}
    for page_id, tag in enumerate(["p"] * 2 + ["div"] * 5):
        title, *paragraphs = [
            *blocks[:-1],
            f"{generate_text(0, 9)} {replace_words(blocks[-1], page_id, 1)}",
        ]
        body = "".join(f'<{tag} class="text">{text}</{tag}>' for text in paragraphs)
        rows.append(
            (page_id, f"http://{tag}.example/{page_id}", f"<h1>{title}</h1>{body}")
        )
        expected[page_id] = "\n\n".join([title, *paragraphs])
    rows.append((9, None, "<article>first</article><article>other</article>"))
    assert extract_texts_by_id(spark, rows) == expected | {9: "first"}


def test_style_tree_entropies_match_reference(spark):
    htmls = [
        f"<div>{generate_text(i, 9)}<p>{generate_text(i % 2, 3)}</div><div>{'<menu></menu>' * (i % 3)}same</div>"
        for i in range(12)
    ]
    styles = defaultdict(Counter)
    texts = defaultdict(Counter)
    for page in (PageTree(html, "a.example") for html in htmls):
        for node in page.nodes:
            styles[node.key][tuple(node.children)] += 1
        for index, _, text in page.blocks:
            texts[page.nodes[index].key][text] += 1
    rows = [(page_id, "http://a.example/", html) for page_id, html in enumerate(htmls)]
    tree = collect_by_id(site_style_tree(pages(spark, rows)), "node")

    assert set(tree) == set(styles)
    for key, row in tree.items():
        count, total_chars = styles[key].total(), sum(
            len(text) * n for text, n in texts[key].items()
        )
        presentation = -sum(
            n / count * math.log(n / count, count) for n in styles[key].values()
        )
        weighted_entropy = sum(
            len(text) * n * math.log(n, count) for text, n in texts[key].items()
        )
        content = 1 - weighted_entropy / total_chars if total_chars else 1
        assert row[1:5] == pytest.approx(
            (count, presentation, content, total_chars / count)
        )


def test_extracts_sample_pages_with_and_without_markup_hints(spark):
    pdf = pd.read_parquet(f"{sample_dir('sf0.1')}/pages.parquet")
    expected, unmarked_rows = {}, []
    for page_id, url, html in pdf[["page_id", "url", "html"]].to_numpy():
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        expected[page_id] = "\n\n".join(filter(None, blocks))
        unmarked_html = re.sub(
            '(</?)(?:nav|article|footer|div class="ad")>', r"\1div>", html
        )
        unmarked_rows.append((page_id, url, unmarked_html))
    actual = collect_by_id(page_main_texts(spark, sample_dir("sf0.1")), "page_id")
    assert {page_id: row[2:] for page_id, row in actual.items()} == {
        page_id: (text, len(text)) for page_id, text in expected.items()
    }
    # An unmarked ad that differs on nearly every page of its host is indistinguishable from content.
    by_entropy = extract_texts_by_id(spark, unmarked_rows)
    assert all(expected[page_id] in text for page_id, text in by_entropy.items())
    assert sum(
        expected[page_id] == text for page_id, text in by_entropy.items()
    ) > 0.99 * len(expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_texts_by_id(spark, []) == {}
