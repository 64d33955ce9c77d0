"""Tests for HTML main-text extraction. All pages are synthetic."""

import pytest

from tests.llm.made_up import documents
from tripfold.llm.html_extraction import extract_main_text, extract_page_text

FIRST_PARAGRAPH = "The bridge opened in spring, after nine years of work. It carries trams, bikes and cabs."
SECOND_PARAGRAPH = (
    "Traders on both banks, who had feared the noise, now say that business is better."
)
ARTICLE_HTML = f"<h1>New bridge</h1><p>{FIRST_PARAGRAPH}<h2>Trade</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Trams<li>Cabs</ul><p>Yes."
ARTICLE_TEXT = (
    f"New bridge\n{FIRST_PARAGRAPH}\nTrade\n{SECOND_PARAGRAPH}\nTrams\nCabs\nYes."
)
MENU_HTML = "<ul>" + "<li><a href='/x'>Sports and weather</a>" * 9 + "</ul>"
COMMENT_HTML = "<p>Well, I crossed it twice, and, to be honest, I liked the old ferry far more.</p>"


@pytest.mark.parametrize(
    "layout",
    [
        "<header>Daily</header><nav>{menu}</nav><article>{story}</article><footer>{chatter}",
        "<main><article>{story}<div class='ad-slot'>{chatter}</div><form>Your name, please.</form>"
        "<section id=comments><article>{chatter}{chatter}{chatter}{chatter}</article></section>"
        "</article><aside>{chatter}</aside></main><div class='cookie notice'>{chatter}</div>",
        "<div class=a>{menu}</div><div class=b><div class=c>{story}</div>"
        "<div class=d>{chatter}</div></div><div class=e>"
        + "<div class=f>{chatter}</div>" * 12
        + "</div><div>Imprint, 2024.</div>",
        "<form><div class='page sidebar'><table><tr><td class=l><a href=/>Home</a>"
        "<td class=m>{story}<tr><td class=z>Imprint</table></div></form>",
        "<body class=comments><div class='post has-sidebar'>{story}<div>{menu}</div></div>",
        "<article>{story}<div class=g>Buy a bike, today only.</div><div class=h>"
        "<div>{chatter}</div><div><p>Me too.</div><div><p>No!</div></div></article>",
        "<table><tr><td>{menu}<td>{story}<td>{chatter}<tr><td>Imprint, 2024.</table>",
        "<article>{story}</article><article><h3><a href=/>More</a></h3>{chatter}</article>",
        "{story}",
    ],
)
def test_extracts_article_with_and_without_semantic_markup(layout):
    assert (
        extract_page_text(
            layout.format(story=ARTICLE_HTML, menu=MENU_HTML, chatter=COMMENT_HTML)
        )
        == ARTICLE_TEXT
    )


def test_prepends_headline_from_separate_container():
    page = f"<div><h1>New bridge</h1></div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
    assert (
        extract_page_text(page) == f"New bridge\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_keeps_code_block_between_paragraphs():
    page = f"<article><p>{FIRST_PARAGRAPH}<div class=highlight><pre>x =  1</pre></div><p>{SECOND_PARAGRAPH}</article>"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\nx = 1\n{SECOND_PARAGRAPH}"


def test_includes_headline_and_sections_from_sibling_containers():
    page = (
        "<article><header><h1>New bridge</h1><p>By a reporter</p></header>"
        f"<section><div><p>{FIRST_PARAGRAPH}</div></section><section class=b><p>Short</section></article>"
    )
    assert extract_page_text(page) == f"New bridge\n{FIRST_PARAGRAPH}\nShort"


@pytest.mark.parametrize("around", ["article", "main", "div"])
@pytest.mark.parametrize(
    "names", [("history", "costs", "plans"), ("part-1", "part-2", "part-3")]
)
@pytest.mark.parametrize(
    "box, text",
    [
        (
            "<section id={}><h2>Trade</h2><p>{}</p></section>",
            f"Trade\n{SECOND_PARAGRAPH}",
        ),
        (
            "<div class={}><div><h2>Trade</h2></div>{}</div>",
            f"Trade\n{SECOND_PARAGRAPH}",
        ),
        ("<div class={}><p>{}</p></div>", SECOND_PARAGRAPH),
        ("<section id={}><div class=inner><p>{}</p></div></section>", SECOND_PARAGRAPH),
        ("<div class={}><ul><li>{}<li>Cabs</ul></div>", f"{SECOND_PARAGRAPH}\nCabs"),
    ],
    ids=range(5),
)
def test_keeps_named_sections_after_lead_paragraphs(around, names, box, text):
    lead = f"<h1>New bridge</h1><p>{FIRST_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p>"
    sections = "".join(box.format(name, SECOND_PARAGRAPH) for name in names)
    boilerplate = f"<div class=g>Buy now.</div><section id=comments><h2>Views</h2>{COMMENT_HTML}</section>"
    page = f"<nav>{MENU_HTML}</nav><{around}>{lead}{sections}{boilerplate}</{around}><footer>{COMMENT_HTML}"
    assert extract_page_text(page) == "\n".join(
        ["New bridge", FIRST_PARAGRAPH, FIRST_PARAGRAPH, text, text, text]
    )


@pytest.mark.parametrize("text", ["", "Of", "no | marks | here"])
def test_short_article_does_not_fall_back_to_boilerplate(text):
    page = f"<div class=ad>{FIRST_PARAGRAPH}</div><article><p>{text}</article><footer>{SECOND_PARAGRAPH}</footer>"
    assert extract_page_text(page) == text


def test_prefers_short_article_with_headline_over_surrounding_unmarked_text():
    page = f"<div class=x>{FIRST_PARAGRAPH * 9}</div><article><h1>Of.</h1><p>Of.</article>{COMMENT_HTML}"
    assert extract_page_text(page) == "Of.\nOf."


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a &amp;amp; <b>b</b>c&nbsp;&#233;&#x1F695;\n\t&lt;p&gt; </p>",
            "a &amp; bc é🚕 <p>",
        ),
        (
            "<p>a<script>var t='</p><p>no'</script><style>p{}</style><!-- <p>no -->b",
            "ab",
        ),
        (
            "<title>no</title><P title='a > b'>1 < 2<BR>next<span hidden>no</span>",
            "1 < 2\nnext",
        ),
        (
            "<p>a<svg><text>no</text></svg><button>no</button><i style='display: none'>no</i>",
            "a",
        ),
        ("<p><b>bold<br><p>plain</b> still</div></p><a href='cut", "bold\nplain still"),
        ("<p>&#" + "9" * 5_000 + "; &#000000000065;", "� A"),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
        ("no markup", "no markup"),
    ],
    ids=range(8),
)
def test_handles_malformed_and_edge_case_html(page, text):
    assert extract_page_text(page) == text


def test_returns_one_row_per_input_row(spark):
    def create_pages_df(rows):
        column_mapping = {
            "doc_id": "page_id",
            "text": "html",
            "kind": "url",
            "size": "n_chars",
        }
        return documents(spark, rows).withColumnsRenamed(column_mapping)

    rows = [
        (1, None),
        (2, ""),
        (3, "<p>🚕"),
        (3, "<p>🚕"),
        (None, f"<p>{FIRST_PARAGRAPH}" * 30_000),
    ]
    actual = extract_main_text(create_pages_df(rows)).orderBy("page_id").collect()
    assert [(row.page_id, row.url, row.n_chars) for row in actual] == [
        (None, "extra", 30_000 * (len(FIRST_PARAGRAPH) + 1) - 1),
        *[(1, "extra", 0), (2, "extra", 0), (3, "extra", 1), (3, "extra", 1)],
    ]
    assert extract_main_text(create_pages_df([])).isEmpty()
