"""Tests that HTML extraction returns the full article text without boilerplate across page layouts."""

import re
from html import unescape

import pytest

from millrace.llm.html_text import extract_main_text, main_text
from millrace.llm.queries import page_texts
from tests.llm.support import collect_records, read_table_rows
from tests.support import make_df

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town, its mill included, stood in water."
SECOND_PARAGRAPH = "Nobody was hurt. The council, which met at noon, promised pumps, sandbags and an inquiry."
THIRD_PARAGRAPH = "Older residents recall a worse flood, although they disagree, as ever, about the year."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><h2>Aftermath</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Pumps<li>Sand</ul><p>{THIRD_PARAGRAPH}</p><p>Yes.</p>"
ARTICLE_TEXT = "\n".join(
    [
        "Flood",
        FIRST_PARAGRAPH,
        "Aftermath",
        SECOND_PARAGRAPH,
        "Pumps",
        "Sand",
        THIRD_PARAGRAPH,
        "Yes.",
    ]
)
LINKS_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{n}'>Another story, number {n}.</a></li>" for n in range(8)
    )
    + "</ul>"
)
COMMENT_TEXT = "I was there, and I must say, it was wet."

LAYOUTS = {
    "semantic": f"""<html><head><title>Flood</title><style>p {{}}</style></head><body><header><h1>Gazette</h1></header>
        <nav>{LINKS_HTML}</nav><main><article><header><h1>Flood</h1></header>{BODY_HTML}<aside>{COMMENT_TEXT}</aside>
        <div class="ad-slot">{COMMENT_TEXT}</div><script>var p = "</p>";</script><footer>Filed under news.</footer></article>
        <section id="comments">{f"<article><p>{COMMENT_TEXT * 9}</p></article>" * 5}</section></main>
        <form><label>{COMMENT_TEXT}</label><textarea>x</textarea></form><footer>{COMMENT_TEXT}</footer></body></html>""",
    "named boxes": f"""<div class="page sidebar-layout"><div id="topMenu">{LINKS_HTML}</div>
        <div class="cookie-notice">{COMMENT_TEXT}</div><div class="post"><h1>Flood</h1><div class="text">{BODY_HTML}</div></div>
        <div class="sidebar"><p>{COMMENT_TEXT * 3}</p></div><div class="comment-list"><p>{COMMENT_TEXT * 20}</p></div></div>""",
    "meaningless names": f"""<div class="a">{LINKS_HTML}</div><div class="b">We use biscuits. Agreed?</div>
        <div class="c"><h1>Flood</h1>{BODY_HTML}<div class="x">Buy boots.</div>{LINKS_HTML}</div>
        <div class="d">{f"<div class='e'><b>Kim</b><p>{COMMENT_TEXT * 2}</p></div>" * 6}</div>
        <div class="f">All rights reserved.</div>""",
    "only divs": f"""<div>{LINKS_HTML}</div><div>Biscuits?</div><div><h1>Flood</h1>{BODY_HTML.replace("p>", "div>")}</div>
        <section>{f"<div><div>Kim</div><div>{COMMENT_TEXT}</div></div>" * 4}</section><div>Imprint</div>""",
    "byline and lead": f"""<div class="post has-comments"><div class="post-header"><h1>Flood</h1><div>By Kim</div></div>
        <div class="lead">{FIRST_PARAGRAPH}</div><div class="text">{BODY_HTML.partition("</p>")[2]}</div></div>
        <div id="comments"><p>{COMMENT_TEXT * 40}</p></div>""",
    "table": f"""<table><tr><td>{LINKS_HTML}<td><h1>Flood</h1>{BODY_HTML}<td>Weather: wet.<tr><td>Imprint</table>""",
    "flat": f"<div>{LINKS_HTML}</div><h1>Flood</h1>{BODY_HTML}<div><p>Imprint</p></div>",
    "inside a form": f"<form><nav>{LINKS_HTML}</nav><div><h1>Flood</h1>{BODY_HTML}</div><button>Send</button></form>",
    "with teasers": f"<article><h1>Flood</h1>{BODY_HTML}</article>"
    + f"<article><h2>More</h2><p>{COMMENT_TEXT}</article>" * 3,
    "hidden parts": f"<article><h1>Flood</h1><p hidden>x</p>{BODY_HTML}<!-- <p>y --><p style='display: none'>z",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;b &lt;i&gt; &#233;&#x41;&eacute; &amp;amp;\n\t c&nbsp;d </p>",
            "a&b <i> éAé &amp; c d",
        ),
        (
            "<p>un<b>believ</b>able, <a href=x>this</a> is<p>1 < 2<br>next",
            "unbelievable, this is\n1 < 2\nnext",
        ),
        ("<P TITLE='a > b'>Upper</P></div></span>", "Upper"),
        ("no markup at all", "no markup at all"),
        (
            "<nav>Home</nav><div class=ad>Buy, buy, buy.</div><article></article><footer>Bye.</footer>",
            "",
        ),
        ("<p>Cut off in a ta<a href='", "Cut off in a ta"),
        (
            "<p>a &#" + "9" * 5000 + "; b<![odd[ x ]]></p>",
            "a \N{REPLACEMENT CHARACTER} b",
        ),
        ("<div>" * 3000 + "Deep.", "Deep."),
        (
            "<nav><a href=/>Home</nav><form><button><div>Go</div></form><p>Left open before.",
            "Left open before.",
        ),
    ],
    ids=range(9),
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html) == text


def test_handles_null_empty_and_long_pages(spark):
    pages_df = make_df(
        spark,
        "n int, html string, text int",
        (0, None, 1),
        (1, "", 1),
        (2, f"<p>{FIRST_PARAGRAPH}</p>" * 30_000, 1),
    )
    assert [
        row["text"] for row in collect_records(extract_main_text(pages_df), "n")
    ] == ["", "", "\n".join([FIRST_PARAGRAPH] * 30_000)]


def test_corpus_page_text_matches_article_element_blocks(spark, larger_data):
    rows = collect_records(page_texts(spark, larger_data), "page_id")
    for row, page in zip(rows, read_table_rows(larger_data, "pages"), strict=True):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page["html"])[1]
        )
        expected_text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        assert row == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": expected_text,
            "n_chars": len(expected_text),
        }
