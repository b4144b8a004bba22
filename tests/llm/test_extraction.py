"""Tests for main text extraction, on synthetic pages with and without semantic markup."""

import html
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm import jobs
from loadbay.llm.extraction import extract_main_text, extract_page_text
from tests.llm.corpus import generate_text, collect_row_counts, table

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
NAV_MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/all'>All stories</a></ul>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp;&nbsp;\n b&#x21; <B>bo</B>ld 1 < 2<br>next",
            "a &amp; b! bold 1 < 2\nnext",
        ),
        (
            '<script>x="</p>"</script><!-- <p>no --><p title="a>b">yes</p><style>p{',
            "yes",
        ),
        (
            "<article><p>kept<p class='ad-slot'>buy<p>too</p><p>cut off<a hre",
            "kept\ntoo\ncut off",
        ),
        ("<nav>menu</nav><div id=cookieBanner>ok?</div><footer>legal</footer>", ""),
        (
            "<form><label>x</label><article><header><h1>Head</h1>by me</header>body",
            "Head\nbody",
        ),
        ("<div class='has-sidebar'><p>text</p><p hidden>secret</p></div>", "text"),
        (
            "<main><p>a</p><section class=comments><article>long reply</article></section>",
            "a",
        ),
        (f"<article><p>{FIRST}</p></article><article><p>a teaser</p></article>", FIRST),
        (f"<div><p>{FIRST}</p></div><article><p>a teaser</p></article>", FIRST),
    ],
)
def test_strips_markup_and_boilerplate(page, text):
    assert extract_page_text(page) == text


def test_finds_main_text_from_text_density_alone():
    page = (
        f"<div><p>Welcome to our site</p>{NAV_MENU_HTML}</div>"
        f"<div><h1>Title</h1><div>{FIRST}</div><p>Short.</p><p>{SECOND}</p></div>"
        f"<div><div><p>{generate_text(3, 12)}</p></div><div><p>{generate_text(4, 15)}</p></div></div>"
        "<div>Printed on recycled pixels</div>"
    )
    assert extract_page_text(page) == f"Title\n{FIRST}\nShort.\n{SECOND}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div><div><p>{generate_text(3, 70)}<p>Agreed!</div>",
        f"<div><h1>Title</h1></div><div><p>{FIRST}<p>{SECOND}</div><div>Small print</div>",
        f"<table><tr><td>Welcome<td>Title<br>{FIRST}<br><br>{SECOND}<td>Small print</table>",
    ],
    ids=["long comments", "headline apart", "table layout"],
)
def test_layouts_without_semantic_markup(page):
    assert extract_page_text(page) == f"Title\n{FIRST}\n{SECOND}"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["<", ">", "</", "p", "a", "div", "=", '"', " ", "&#", "<!--"])
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    lines = extract_page_text("".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_job_extracts_article_text(spark, usual_dir):
    expected = Counter()
    for page_id, url, page in jobs.read_table(spark, usual_dir, "pages").collect():
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected[page_id, url, text, len(text)] += 1
    assert collect_row_counts(jobs.page_texts(spark, usual_dir)) == expected


def test_edge_cases_and_empty_input(spark):
    long_text = generate_text(5, 100_000)
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", "<div>" * 20_000 + long_text, long_text),
        (3, "u", "&#" + "9" * 5000, "\ufffd"),
        (4, "u", "twice", "twice"),
        (4, "u", "twice", "twice"),
    ]
    schema = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "text": pa.string(),
    }
    result_df = extract_main_text(
        table(spark, [(*case[:3], "clash") for case in cases], **schema)
    )
    assert collect_row_counts(result_df) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(table(spark, [], **schema)).count() == 0
