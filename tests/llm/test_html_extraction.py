"""HTML extraction tests. All pages, including their notices and reader comments, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pillarwatch.llm import queries
from pillarwatch.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm import corpora
from tests.llm.brute_force import collect_by_id

FIRST = "The river rose overnight, covering the fields, the lower road and, by morning, most of the market square."
SECOND_PARAGRAPH = "Nobody was hurt, the council said, although repairs to the bridge, the mill and the school will take months."
COMMENTS_HTML = (
    "<p>Well, I said so, years ago, and nobody, not one of them, listened to me, did they, at all?</p>"
    * 9
)
LINKS = (
    "<ul>"
    + '<li><a href="/x">Another story, with commas, that you might like to read</a>' * 9
    + "</ul>"
)
BODY = f"<p>{FIRST}<p>{SECOND_PARAGRAPH}"
COMMENT_TEXT = "Well, I said so, years ago, and nobody, not one of them, listened."
COMMENT_WITH_BYLINE = (
    f'<div><a href="/u">reader</a> 2 days ago</div><p>{COMMENT_TEXT}</p>'
)
COMMENT_WITH_REPLY_LINK = (
    f'<div><b>reader</b><p>{COMMENT_TEXT}</p><a href="#r">Reply</a></div>'
)
FRAGMENTS = '< > </ <! <![ <!-- & &#99999999; a <p> </p> <a <li> <tr> </div> " = <br/> \0'.split()
FRAGMENTS += [
    "<div>",
    "<h1>",
    "<h2>Comments</h2>",
    "<header>",
    "<main>",
    "<form>",
    FIRST,
    COMMENT_WITH_REPLY_LINK,
]

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{COMMENTS_HTML}</aside>",
    "classes": f'<div class="cookieBanner">{COMMENTS_HTML}</div><div>{BODY}</div><div id="comments">{COMMENTS_HTML}</div>',
    "no hints": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>All rights reserved</div>",
    "told by a heading": f"<div>{BODY}</div><div><h3>Comments (9)</h3>{COMMENTS_HTML}</div><h3>More to read</h3>{LINKS}",
    "named both ways": f'<div class="post has-comments">{BODY}</div><div class="comment">First!</div>',
    "table": f"<table><tr><td>{LINKS}<td>{FIRST}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
    "split": f'<div class="part"><p>{FIRST}</div><div class="ad">Buy now</div><div class="part"><p>{SECOND_PARAGRAPH}</div>',
    "lead beside": f"<section><p>{FIRST}</p><div class=story><p>{SECOND_PARAGRAPH}</div>{LINKS}</section>",
    "sections": f"<article><section><div><p>{FIRST}</div></section><section>{SECOND_PARAGRAPH}</section></article>",
    "clutter inside": f"<main><p>{FIRST}<span class=ad>Buy</span></p>{LINKS}<form>Mail</form><p hidden>x<p>{SECOND_PARAGRAPH}",
    "framed": f'<body class="menu-open"><form><div class="has-sidebar"><main>{BODY}</main></div></form>',
    "code": f'<title>T</title><style>p{{}}</style><script>a="</p>"</script><!-- <p>old --><![x]><DIV>{BODY}',
    "deep": "<div>" * 20_000 + BODY,
    "a longer comment": f'<article>{BODY}</article><article class="comment">{COMMENTS_HTML}</article>',
    "comments of a post": f'<div class="post">{BODY}</div><div class="post-comments">{COMMENTS_HTML}</div>',
    "comments with a title": f'<article>{BODY}</article><section id="comments"><h1>Talk</h1>{COMMENTS_HTML}</section>',
    "content of a sidebar": f'<div id="content">{BODY}</div><div class="sidebar-content">{COMMENTS_HTML}</div>',
    "main footer": f'<div>{BODY}</div><footer class="main-footer">{COMMENTS_HTML}</footer>',
    "site title aside": f"<aside><h1>Site</h1>{COMMENTS_HTML}</aside><div>{BODY}</div>",
    "heading in the flow": f"<div>{BODY}<h3>Comments</h3><h4>First!</h4>{COMMENTS_HTML}</div>",
    "thread beside": f'<div class="a">{BODY}</div><div class="b"><h2>Your views</h2>{COMMENT_WITH_REPLY_LINK * 6}</div>',
    "thread of articles": f"<div>{BODY}</div><section>"
    + f"<article>{COMMENT_WITH_BYLINE}</article>" * 4,
    "thread inside": f"<article>{BODY}<section>{COMMENT_WITH_REPLY_LINK * 2}</section></article>",
    "thread as a list": f"<main>{BODY}<ol>" + f"<li>{COMMENT_WITH_BYLINE}</li>" * 4,
    "names run together": f'<div>{BODY}<div class="adbox">Buy</div></div><ol class="commentlist"><li>{COMMENTS_HTML}</ol>',
    "labelled": f'<article><div aria-label="Advertisement">Buy</div><p aria-hidden="true">x</p>{BODY}</article>',
    "qualified": f'<div class="with-sidebar"><article class="tag-cookies comments-open">{BODY}</article></div>',
    "unclosed menu": f"<nav>{LINKS}</nav><nav>{LINKS}<article>{BODY}</article>",
    "unclosed header": f'<header><a href="/">Site</a><main>{BODY}</main><footer>Imprint</footer>',
    "form around all": f"<form><div>{LINKS}</div><div>{BODY}</div></form>",
    "wrapped paragraphs": f"<div>{LINKS}</div><div><div><p>{FIRST}</p></div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
    "bare paragraphs": f"<div>{LINKS}</div><div><div>{FIRST}</div><div>{SECOND_PARAGRAPH}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == f"{FIRST} {SECOND_PARAGRAPH}"


def test_preserves_full_article_text_in_order():
    page = """<article><header><h1>A &amp; B</h1></header><p> caf&eacute;\n <b>bo</b>ld&nbsp;&#x1F600;
        <a href=x>link</a><ul><li>one<li>two</ul>bare<p>Ok.<pre><i class="comment"># why</i></pre></article>"""
    assert extract_page_text(page) == "A & B café bold 😀 link one two bare Ok. # why"


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<article><h1>Comments</h1><p>{FIRST}</article>", f"Comments {FIRST}"),
        (
            f"<main><p>{FIRST}<section><h2>Related work</h2><p>{SECOND_PARAGRAPH}",
            f"{FIRST} Related work {SECOND_PARAGRAPH}",
        ),
        (
            f"<main><p>{FIRST}<h2>Related stories</h2><p>Elsewhere<h2>Later</h2><p>{SECOND_PARAGRAPH}",
            f"{FIRST} Later {SECOND_PARAGRAPH}",
        ),
        (
            f"<main><p>{FIRST}"
            + f"<div><h2>Step</h2><p>{SECOND_PARAGRAPH}<p>Ok</div>" * 3,
            FIRST + f" Step {SECOND_PARAGRAPH} Ok" * 3,
        ),
        (
            "<main>" + f"<div>{COMMENT_WITH_BYLINE}</div>" * 3,
            " ".join([f"reader 2 days ago {COMMENT_TEXT}"] * 3),
        ),
        (
            f"<div><div>{FIRST}</div><div>Why?</div><div>{SECOND_PARAGRAPH}</div></div>",
            f"{FIRST} Why? {SECOND_PARAGRAPH}",
        ),
        (
            f'<div class="content-sidebar"><div><h1>Flood</h1><p>{FIRST}</div></div>',
            f"Flood {FIRST}",
        ),
        (
            f'<div class="post"><header><h1>Flood</h1></header><p>{FIRST}</div>',
            f"Flood {FIRST}",
        ),
    ],
    ids=[
        "title",
        "section",
        "resumed",
        "steps",
        "forum",
        "short between",
        "columns",
        "own header",
    ],
)
def test_preserves_content_that_resembles_boilerplate(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "rest",
    [
        f"<footer>{FIRST}</footer>",
        f'<div class="cookies">{FIRST}</div>',
        "<form><p>Get our letter</form>",
    ],
)
def test_boilerplate_only_page_yields_empty_text(rest):
    assert extract_page_text(f"<div>{LINKS}</div>{rest}") == ""


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_never_raises(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(frame):
    schema = "page_id bigint, url string, html string, text string"
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(3, "v", "plain")] * 2,
        (None, "w", "x"),
        (4, "l", BODY * 9000),
    ]
    expected = {
        1: (None, ""),
        2: ("u", ""),
        3: ("v", "plain"),
        4: ("l", " ".join([FIRST, SECOND_PARAGRAPH] * 9000)),
    }
    assert (
        collect_by_id(extract_main_text(frame(schema, rows)), "url", "text") == expected
    )
    assert extract_main_text(frame(schema, [])).collect() == []


def test_extracts_article_element_from_sample_pages(spark, larger_folder):
    def extract_expected_article(page: str) -> tuple[str, int]:
        text = " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )
        return text, len(text)

    pages = corpora.given(larger_folder, "pages", "page_id", "html")
    result = collect_by_id(
        queries.html_extraction(spark, larger_folder), "text", "n_chars"
    )
    assert result == {
        page_id: extract_expected_article(page) for page_id, page in pages.items()
    }
