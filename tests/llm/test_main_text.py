"""Tests for main text extraction on synthetic pages with known articles in various layouts."""

import html
import random
import re

import pytest

from shoptide.llm import queries
from shoptide.llm.html_blocks import read_page
from shoptide.llm.main_text import select_content_blocks
from tests.llm.support import generate_words, read_records, text_of
from tests.support import collect_sorted_rows

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div class="cookie-bar">{notice}
        </div><main><article><header><h1>{title}</h1><p>By someone</p></header>{first}<aside>{ad}
        </aside>{rest}<footer>{foot}</footer></article><section id="comments">{comments}</section>
        </main><aside>{side}</aside><form><label>{notice}</label><button>Go</button></form>""",
    "named": """<div id="top">{menu}</div><div class="page has-sidebar"><div class="leftSidebar">
        {side}</div><div class="post"><h1>{title}</h1><div class="entry">{first}
        <div class="ad-slot">{ad}</div>{rest}</div></div><div class="comment-list">{comments}</div>
        </div><div class="site-footer">{foot}</div>""",
    "obscure": """<div class="k1">{menu}</div><div class="k2">{notice}</div><div class="k3">
        <div class="k4">{side}</div><div class="k5"><h1>{title}</h1>{first}
        <div class="k6">{ad}</div>{rest}</div><div class="k7">{comments}</div></div>
        <div class="k8"><p>{foot}</p></div>""",
    "nameless": """<div>{menu}</div><div><h2>{title}</h2>{first}{rest}</div><div>{side}</div>
        <div>{comments}</div><div><p>{foot}</p></div>""",
    "split": """<div class="a">{menu}</div><div class="b"><div class="c"><h1>{title}</h1></div>
        <div class="d">{first}</div><div class="e">{ad}</div><div class="d">{rest}</div></div>
        <div class="f">{comments}</div>""",
    "table": """<table><tr><td colspan=3>{notice}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}
        <td>{side}<tr><td colspan=3>{foot}</table>""",
    "form": """<form id="page"><div class="menu">{menu}</div><div><h1>{title}</h1>{first}
        {rest}</div><div role="contentinfo">{foot}</div></form>""",
    "flat": """<div class="x">{notice}</div>{menu}<h1>{title}</h1>{first}<div class="y">{ad}</div>
        {rest}<div class="z">{comments}</div><div class="w">{foot}</div>""",
    "site name": """<div class="q"><h1>Site</h1><p>{notice}</p></div><div class="s">{side}</div>
        <div class="t"><h2>{title}</h2>{first}{rest}</div><div class="u">{comments}</div>""",
    "all inside": """<article><h1>{title}</h1>{first}<div class="z">{ad}</div>{rest}
        <section class="q">{comments}</section></article><div class="e">{side}</div>""",
    "chapters": """<main><h1>{title}</h1><section>{first}</section><section>{rest}</section>
        <section class="j">{comments}</section></main><div class="e">{side}</div>""",
    "wrapped": """<div class="w"><h1>{title}</h1><div class="b">{first}{rest}</div>
        <div class="s">{side}</div><p>{foot}</p></div>""",
}


def parse_main_text(source):
    return " ".join(block.text for block in select_content_blocks(read_page(source)))


def generate_page(layout, seed):
    rng = random.Random(seed)

    def generate_sentences(count):
        lengths = (rng.randint(6, 16) for _ in range(count))
        return " ".join(
            f"{text_of(generate_words(rng.random(), n)).capitalize()}." for n in lengths
        )

    def generate_paragraphs(count, max_sentences=5):
        return "".join(
            f"<p>{generate_sentences(rng.randint(2, max_sentences))}</p>"
            for _ in range(count)
        )

    parts = {
        "title": generate_sentences(1)[:-1],
        "first": generate_paragraphs(rng.randint(1, 3)) + "<p>Yes.</p>",
        "rest": f"<h3>More</h3><ul><li>One<li>Two</ul>{generate_paragraphs(rng.randint(1, 4))}<p>End</p>",
        "menu": "<ul>"
        + "".join(f"<li><a href=/{w}>{w}</a>" for w in generate_words(seed, 8))
        + "</ul>",
        "notice": generate_sentences(2),
        "ad": generate_sentences(1),
        "side": f"<h4>About</h4>{generate_paragraphs(1, max_sentences=3)}",
        "comments": "".join(
            f"<div><b>Name</b>{generate_paragraphs(1)}</div>" for _ in range(9)
        ),
        "foot": generate_sentences(1),
    }
    article_text = re.sub(
        "<[^>]+>", " ", f"{parts['title']} {parts['first']}{parts['rest']}"
    )
    source = f"<title>{parts['title']} | Site</title>{LAYOUTS[layout].format(**parts)}"
    return source, " ".join(article_text.split())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    for seed in range(100):
        source, article_text = generate_page(layout, seed)
        assert parse_main_text(source) == article_text


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("", ""),
        ("No markup, 1 < 2 & 3 > 2.", "No markup, 1 < 2 & 3 > 2."),
        ("<nav>Menu</nav><article></article><footer>Only a footer.</footer>", ""),
        ("<p>Caf&eacute;&nbsp;&#x41;&#66; &amp;lt;", "Café AB &lt;"),
        ("<p>In\n\t b<i>ol</i>d<br>type", "In bold type"),
        (
            '<P title="a > b">One<!-- <p>no</p> --><SCRIPT>x="</p>"</SCRIPT> two.',
            "One two.",
        ),
        ('<p>Seen.</p><p hidden>No.</p><p style="display: none">No.</p>', "Seen."),
        (
            "<div>First line.<br><br>Second <a href=x>line</a>.</div>",
            "First line. Second line.",
        ),
        (
            "<p><b>Open<p>still</b> going.<p>Cut off <a href='",
            "Open still going. Cut off",
        ),
        (
            "<article><h1>T</h1><table><tr><td>1<td>2</table><pre> a\n b</pre>",
            "T 1 2 a b",
        ),
        (
            "<article><div><p>A long start.</p></div><div><p>End</p></div>",
            "A long start. End",
        ),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_html_parsing_matches_browser_behaviour(source, text):
    assert parse_main_text(source) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<p>x. ", "</i>", "<a href=", "<li><ul>", "<!"]
)
def test_large_malformed_page_is_fully_parsed(unit):
    assert parse_main_text(f"{unit * 30_000}><p>The end, at last.").endswith(
        "The end, at last."
    )


def test_main_text_matches_article_element_on_shared_dataset(spark, data_dir):
    def build_expected_row(page):
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]+>", " ", inner_html)).split())
        return page["page_id"], page["url"], text, len(text)

    expected = sorted(map(build_expected_row, read_records(data_dir, "pages")))
    assert collect_sorted_rows(queries.page_main_texts(spark, data_dir)) == expected
