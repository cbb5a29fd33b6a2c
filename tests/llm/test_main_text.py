"""Tests for main content extraction. All HTML pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import queries
from martwright.llm.dom import parse
from martwright.llm.main_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from martwright.sources.datasets import load
from martwright.sources.local_rows import create_local_df
from tests.support import rows

LONG_PARAGRAPHS = [
    f"Paragraph {n} tells of the weather at some length, " * 6 + "and ends."
    for n in range(3)
]
BODY = "".join(f"<p>{text}</p>" for text in LONG_PARAGRAPHS)
STORY = f"<h1>Title</h1>{BODY}<p>Short.</p>"
WANTED = "\n".join(["Title", *LONG_PARAGRAPHS, "Short."])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
READER_COMMENTS = "<p>A reader goes on and on about something else entirely. </p>" * 30


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{STORY}</article><footer>c",
        f"<div>{LINKS}</div><div>Buy now!</div><div>{STORY}</div><div>All rights reserved</div>",
        f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>Legal <a href=x>terms</a></table>",
        f"<div><h1>Title</h1><div>{BODY}<p>Short.</p></div></div><div>{LINKS}</div>",
        f'<div class="post has-sidebar">{STORY}</div><div id="userComments">{READER_COMMENTS}</div>',
        f'<main><article>{STORY}<section class="comments"><article>{READER_COMMENTS}</article></section>',
        f'<form><div>{STORY}<form><p>Sign up</p></form></div><div role="dialog">{READER_COMMENTS}</div>',
        f'<header>Site<article class="sponsored">{STORY}</article><aside><article>{READER_COMMENTS}',
        f'<div><div class="post-header"><h1 id="cookies">Title</h1></div>{BODY}<p>Short.</p></div>',
        f"<article><header><h1>Title</h1></header>{BODY}<aside>{READER_COMMENTS}</aside>{LINKS}<p>Short.",
        f"<div><h1>Title</h1><section>{BODY}</section><section><p>Short.</p></section></div>",
        f'<div>{STORY}<p hidden>x</p><p style="display: none">y</p><button>Like</button></div>',
        f"<title>T</title><style>p{{}}</style><script>a='</p><p>x'</script><!-- <p>y -->{STORY}",
        f"<main><article>{STORY}</article><section><h2>Comments</h2><article>{READER_COMMENTS}</article>",
        f"<article>{STORY}<section><h3>3 responses</h3><article>{READER_COMMENTS}</article></section>",
        f'<div>{STORY}</div><div id="disqus_thread">{READER_COMMENTS}</div><ol class=commentlist>{READER_COMMENTS}',
        f'<article><span class="ad">Buy</span>{STORY}<a class="sponsored" href=x><b>Buy</b></a>',
        f'<consent-box class="cookie">{READER_COMMENTS}</consent-box><div>{STORY}</div>',
        f"<DIV title='a > b'>{STORY}<textarea></div><p>x</textarea></DIV><a href='cut short",
    ],
    ids=lambda page: page[:30],
)
def test_extracts_article_from_various_layouts(page):
    assert extract_page_text(page) == WANTED


@pytest.mark.parametrize(
    "frame",
    [
        "<form><div><a href=/>Home</a></div><div>{}</div></form>",
        '<div class="layout-sidebar-right"><article>{}</article><aside>More</aside></div>',
        '<article class="post comments-open">{}</article>',
    ],
)
def test_wrapper_is_not_treated_as_boilerplate_when_title_is_subheading(frame):
    assert extract_page_text(frame.format(STORY.replace("h1>", "h2>"))) == WANTED


def test_keeps_inline_text_with_boilerplate_markers_in_sentences_headings_and_code():
    page = """<article><h2><span id="Social_life">Social life</span></h2>
        <p>See <a class="related" href=/a/>this</a> too.<pre><span class="comment"># sum</span>"""
    assert extract_page_text(page) == "Social life\nSee this too.\n# sum"


@pytest.mark.parametrize(
    "damage", ["<a ", "<a b='", '<a b="c" ', "<!--", "<![", "</", "<?"]
)
def test_parses_unclosed_markup_in_linear_time(damage):
    start_time = time.process_time()
    assert extract_page_text(f"<div>{STORY}</div>" + damage * 100_000) == WANTED
    assert time.process_time() - start_time < 5


def test_decodes_character_references_with_any_number_of_digits():
    assert (
        extract_page_text(f"&#{'9' * 5000}; &#{'0' * 5000}65; &#0;")
        == "\ufffd A \ufffd"
    )


def test_blocks_are_decoded_trimmed_and_joined():
    page = """<div><h2> A &amp;amp; B &#233;&#x1F600; </h2><p>One <b>bo<i>ld</b></i>
        <a href="x">link</a>&nbsp;end<br>Next<p>  <p>x &lt;y&gt;<script>no</script>z
        <ul><li>first<li>second</ul>loose</div>"""
    blocks = [
        "A &amp; B é😀",
        "One bold link end",
        "Next",
        "x <y>z",
        "first",
        "second",
        "loose",
    ]
    assert extract_page_text(page) == "\n".join(blocks)


def test_links_reduce_composite_density():
    body, plain_paragraph, _, linked_paragraph, _ = parse(
        "<p>twenty characters ok</p><p>ten chars <a href=x>and a link"
    )
    assert (body.chars, body.link_chars, body.tags, body.links) == (40, 10, 3, 1)
    assert composite_density(plain_paragraph, body) == pytest.approx(77.55, abs=0.01)
    assert composite_density(linked_paragraph, body) == pytest.approx(11.55, abs=0.01)


def test_handles_deeply_nested_and_very_long_pages():
    assert extract_page_text("<div>" * 20_000 + "deep") == "deep"
    assert extract_page_text("<p><b>same text" * 20_000) == "\n".join(
        ["same text"] * 20_000
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <div> </div> <a|href> </a> <li> <td> <tr> <h1> </h2> <article> <nav> </nav>
            <svg> </svg> <b> </b> <br/> <![x[ <!-- --> <script> &# &amp < >
            <div|class> text""".split()
        )
    )
)
def test_malformed_markup_yields_normalized_text(fragments):
    text = extract_page_text("".join(fragments).replace("|", " "))
    assert text == "" or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_pages_without_content_return_empty_text(spark):
    pages = [
        (None, "old"),
        ("", "old"),
        (f"<nav>{LINKS}</nav><footer>c</footer>", None),
    ]
    pages_df = create_local_df(
        spark, [*pages, *[("just text", "old")] * 2], "html string, text string"
    )
    assert (
        rows(extract_main_text(pages_df).select("text"))
        == [("",)] * 3 + [("just text",)] * 2
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def get_article_text(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = load(spark, sample_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, get_article_text(p.html), len(get_article_text(p.html)))
        for p in pages
    ]
    assert rows(queries.page_texts(spark, sample_dir)) == sorted(expected)
