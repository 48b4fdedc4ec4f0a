"""Test main text extraction on synthetic HTML pages, including deliberately malformed ones."""

import pytest

from lakeferry.llm.main_text import extract_main_text
from tests.llm.texts import with_clashing_columns
from tests.support import assert_rows, evaluate, create_df

FIRST_PARAGRAPH = "The harbour, once busy, now shelters a few boats, two cranes and a great many gulls."
SECOND_PARAGRAPH = "Its keeper, who is eighty, still lights the lamp, although no ship has asked for it."
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
BOILERPLATE_HTML = "<p>Buy now, pay later, save more, and tell your friends, family and neighbours.</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">A long, long link to page number {n}</a>' for n in range(9)
)

PAGES = {
    "semantic tags": (
        f"""<!DOCTYPE html><head><title>Tab</title><style>p > a {{}}</style>
        <script>let end = "</p>";</script></head><body><header>{BOILERPLATE_HTML}</header><nav>{LINKS_HTML}</nav>
        <article><header><h1>Title</h1></header><section><p>{FIRST_PARAGRAPH}</section><aside>{BOILERPLATE_HTML}</aside>
        <div class="inline-ad">{BOILERPLATE_HTML}</div><section><p>{SECOND_PARAGRAPH}</section><form>{BOILERPLATE_HTML}</form>
        </article><!-- <p>gone</p> --><footer>{BOILERPLATE_HTML}</footer>""",
        f"Title\n\n{ARTICLE_TEXT}",
    ),
    "nameless boxes": (
        f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>Imprint</div>",
        ARTICLE_TEXT,
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        ARTICLE_TEXT,
    ),
    "longer comments": (
        f'<div>{ARTICLE_HTML}</div><div id="comments">{f"<article>{BOILERPLATE_HTML * 3}</article>" * 9}</div>',
        ARTICLE_TEXT,
    ),
    "siblings": (
        f"""<div><h2>Title</h2><div class="part">{ARTICLE_HTML * 3}</div><ul>{LINKS_HTML}</ul>
        <div class="part"><p>The end.</p></div><div>{ARTICLE_HTML}</div><div>Print</div></div>""",
        "\n\n".join(
            [
                "Title",
                ARTICLE_TEXT,
                ARTICLE_TEXT,
                ARTICLE_TEXT,
                "The end.",
                ARTICLE_TEXT,
            ]
        ),
    ),
    "wrappers": (
        f'<form><div class="with-sidebar"><main>{ARTICLE_HTML}</main><div class="sidebar">{BOILERPLATE_HTML}</div>',
        ARTICLE_TEXT,
    ),
    "notices and hidden text": (
        f"""<div class="cookieBanner">{BOILERPLATE_HTML * 9}</div><div role="dialog">{BOILERPLATE_HTML}</div>
        <div>{ARTICLE_HTML}<p hidden>No</p><p style="display: none">No</p></div>""",
        ARTICLE_TEXT,
    ),
    "lists and links": (
        f"""<article><p>{FIRST_PARAGRAPH}<ul><li>First<li>Second</ul><p><a href="/">Source</a></p>
        <ul>{LINKS_HTML}</ul></article>""",
        f"{FIRST_PARAGRAPH}\n\nFirst\n\nSecond\n\nSource",
    ),
    "references and spaces": (
        "<P title='a > b'>  Fish &amp;\n chips<BR>cost &#163;5, &lt;b&gt; <b>bo</b>ld, 1 < 2 😀",
        "Fish & chips cost £5, <b> bold, 1 < 2 😀",
    ),
    "overlong reference": (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "� A"),
    "unclosed tags": (
        f"<div><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}<a href='cut",
        ARTICLE_TEXT,
    ),
    "deep nesting": ("<div>" * 20_000 + ARTICLE_HTML, ARTICLE_TEXT),
    "very long": (ARTICLE_HTML * 10_000, "\n\n".join([ARTICLE_TEXT] * 10_000)),
    "plain text": ("Just words", "Just words"),
    "only furniture": (
        f"<nav>{LINKS_HTML}</nav><footer>{BOILERPLATE_HTML}</footer><script>cut(",
        "",
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    texts = evaluate(
        spark,
        extract_main_text("value"),
        "string",
        [html for html, _ in PAGES.values()],
    )
    return dict(zip(PAGES, texts))


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


@pytest.mark.parametrize("copies", [0, 2])
def test_extracts_text_per_row_regardless_of_other_columns(spark, copies):
    pages = with_clashing_columns(
        create_df(spark, "url string, html string", [(None, ARTICLE_HTML)] * copies)
    )
    assert_rows(
        pages.select("url", extract_main_text("html")), [(None, ARTICLE_TEXT)] * copies
    )
