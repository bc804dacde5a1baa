"""Tests for article extraction from synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import collect_by_id, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillsight.llm.corpus import read_table
from tillsight.llm.jobs import page_main_texts
from tillsight.llm.main_text import extract_main_text, main_text
from tillsight.sources.literals import create_local_dataframe

PAGE_SCHEMA = "page_id long, html string"
PARAGRAPHS = [
    f"{generate_text(n, 20)}, {generate_text(-n, 15)}, {generate_text(n + 9, 9)}."
    for n in range(1, 5)
]
ARTICLE_TEXT = " ".join(["Title", *PARAGRAPHS])
FIRST, SECOND = (
    "".join(f"<p>{text}</p>" for text in section)
    for section in (PARAGRAPHS[:3], PARAGRAPHS[3:])
)
ARTICLE_HTML = f"<h1>Title</h1>{FIRST}{SECOND}"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{generate_text(n, 9)}, more</a>' for n in range(30)
)
COMMENTS_HTML = "".join(
    f"<div><b>Reader</b><p>{generate_text(n, 60)}, yes, no, so</p></div>"
    for n in range(9)
)
COMMENTS_WITH_AUTHOR_LINKS_HTML = COMMENTS_HTML.replace(
    "<b>Reader</b>", "<a href=/reader>Reader</a> wrote"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav><main><article>
        <header><h1>Title</h1></header>{FIRST}<aside>Aside</aside><form><p>Sign up</form>{SECOND}
        <footer>Tags</footer></article><section id="comments">{COMMENTS_HTML}</section></main>""",
    "named": f"""<div class="page has-sidebar"><div id="cookieNotice"><p>{generate_text(0, 40)}</div>
        <div class="post"><h1>Title</h1>{FIRST}<div class="ad-slot">Buy, now</div>{SECOND}
        <div class="post-comments">{COMMENTS_HTML}</div></div><div class=sidebar>{FIRST}</div></div>""",
    "unnamed": f"""<div class=a><ul>{LINKS_HTML}</ul></div>
        <div class=b>{ARTICLE_HTML}<ul>{LINKS_HTML[:300]}</ul></div>
        <div class=c><p>All rights reserved by the site, since 2001.</div>""",
    "siblings": f"""<div><h1>Title</h1><div class=part>{FIRST}</div><div class=x>Buy it</div>
        <div class=part>{SECOND}</div></div><div><ul>{LINKS_HTML}</ul></div>""",
    "unnamed comments": f"<div><div>{ARTICLE_HTML}</div><div><h3>Have your say</h3>{COMMENTS_HTML}</div></div>",
    "signed comments inside": f"<div>{ARTICLE_HTML}<div>{COMMENTS_WITH_AUTHOR_LINKS_HTML}</div></div>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "all in a form": f"<form><nav>Menu</nav><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "wrapper named like furniture": f'<div class="sidebar-left"><div>{ARTICLE_HTML}</div></div>',
    "unclosed menu": f"<nav><ul>{LINKS_HTML}</ul><article>{ARTICLE_HTML}</article>",
    "comments under a heading": f"<div>{ARTICLE_HTML}</div><div><h3>Comments (9)</h3>{FIRST * 3}</div>",
    "comments run on": f"<div>{ARTICLE_HTML}<h2>2 responses</h2><h3>Reader</h3>{FIRST * 3}</div>",
    "comments as inner articles": f"<article>{ARTICLE_HTML}{f'<article>{FIRST}</article>' * 2}</article>",
    "comments with headlines": f"""<article>{ARTICLE_HTML}</article>
        <div id=comments><article><h1>No</h1>{FIRST * 3}</article></div>""",
    "captioned inserts": f"""<div><h1>Title</h1>{FIRST}<div><span>Advertisement</span><p>Buy</div>
        <p>- Advertisement -</p><div><a href=/shop>Buy this, too</a></div>{SECOND}
        <div><h3>Related stories</h3><p><a href=/a>One</a> from the day before yesterday</div>""",
    "caption before the article": f"<div><h3>Most read</h3>{SECOND}</div><div>{ARTICLE_HTML}</div>",
    "run-together names": f"""<div class=commentary>{ARTICLE_HTML}<ins class=adsbyshop>Buy</ins>
        <div class=cookiebar>Agree</div><div id=commentbox>{FIRST}</div></div>""",
    "bare": f"<title>Tab</title>{ARTICLE_HTML}<p hidden>Unseen<p style='display: none'>Unseen",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "opening",
    [
        "<form>",
        "<div><p>Advertisement</p>",
        "<div><h4>Share this</h4>",
        "<article>" * 2,
    ],
)
def test_untitled_article_is_not_treated_as_boilerplate(opening):
    assert main_text(f"{opening}{FIRST}{SECOND}") == " ".join(PARAGRAPHS)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#x1F600;&eacute;\n\t c", "a&b <i> 😀é c"),
        (
            "<p>in<b>line</b><br>next<p>block<ul><li>one<li>two</ul>",
            "inline next block one two",
        ),
        ("<P title='a>b'>x <a href=y>link</a> 1 < 2</P>", "x link 1 < 2"),
        ('<script>"</p><p>no"</SCRIPT><!-- <p>no --><![odd]><p>yes<style>no', "yes"),
        ("<nav>Menu</nav><div class=ad>Buy</div><footer>Imprint</footer>", ""),
        ("just text", "just text"),
        (
            "<h1>Comments</h1><h2>Comments on art</h2><p>Few",
            "Comments Comments on art Few",
        ),
    ],
)
def test_handles_markup_entities_and_whitespace(page, text):
    assert main_text(page) == text


MARKUP_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <h1> </h2> <article> <a\thref=x> </a> <!-- < x &#"


@given(
    st.lists(
        st.sampled_from([*MARKUP_FRAGMENTS.split(" "), " ", "9" * 5000]), max_size=30
    )
)
def test_normalises_whitespace_in_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<div>" * 20_000 + "deep"),
        (4, "<p>long, text" * 50_000),
    ]
    rows += [
        (
            None,
            "<div>first</div><div>other</div>" + "<div><a href=x>link link</a></div>",
        )
    ] * 2
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, PAGE_SCHEMA), "text", "n_chars"
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    texts = ["", "", "deep", " ".join(["long, text"] * 50_000), "first", "first"]
    expected = [(row[0], text, len(text)) for row, text in zip(rows, texts)]
    assert collect_sorted_rows(result_df, "page_id", "text", "n_chars") == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_element_from_each_sample_page(spark, large_dir):
    rows_by_id = collect_by_id(page_main_texts(spark, large_dir), "page_id")
    for page in read_table(spark, large_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows_by_id[page.page_id] == (page.page_id, page.url, text, len(text))
