import html
import re

import pytest

from courtside.llm import queries
from courtside.llm.extraction import (
    extract_main_text,
    find_main_content_span,
    main_text,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    random_text,
    sample_rows,
    table,
    with_conflicting_columns,
)

FIRST = random_text(1, 80)
SECOND = random_text(2, 60)
ASIDE = random_text(3, 14)
BODY = f"<h1>Title</h1><p>{FIRST}<p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title {FIRST} {SECOND} End."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 5)}</a>' for n in range(30))
    + "</ul>"
)


def test_content_span_extends_from_density_rise_to_drop():
    assert find_main_content_span(
        [9, 0, 0, 0, 4, 300, 0, 200, 2, 0, 0, 0, 40], 3, 0.5
    ) == slice(4, 11)
    assert find_main_content_span([5], 3, 0.5) == slice(0, 1)
    assert (
        find_main_content_span([0, 0], 3, 0.5)
        == find_main_content_span([], 3, 0.5)
        == slice(0, 0)
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{ASIDE}</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{FIRST}</aside><footer>x</footer>",
        f'<div id="cookieNotice">{FIRST}</div><div class=post>{BODY}</div><div class="comment-list"><p>{FIRST * 9}',
        f"<div>{ASIDE}</div><div>{LINKS}</div><div>{BODY}</div>"
        f"<div><p>{ASIDE}</p><p>{ASIDE}</p></div><div>{ASIDE}</div>",
        f"<table><tr><td>{LINKS}<td>{BODY}<td>{ASIDE}<tr><td>{ASIDE}</table>",
        f'<body class="has-sidebar"><form><div class="content-sidebar-wrap"><div>{BODY}</div></div></form>',
        f"<main><div>{BODY}</div><div><p>{ASIDE}</p></div></main>",
        f"<article>{BODY}<article><p>{FIRST}</p></article><form><p>Reply</p></form></article>",
        f'<div><h1>Title</h1><div><p>{FIRST}</p><div class="ad">{ASIDE}</div><div><p>{SECOND}</div><p>End.</div></div>',
        f"<article><header><h1><a href=/>Title</a></h1></header>{FIRST}<br>{SECOND}<p hidden>x<p>End.",
    ],
)
def test_extracts_article_from_common_layouts(page):
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize("outer", ["main", "div"])
@pytest.mark.parametrize("box", ["section", "div"])
@pytest.mark.parametrize(
    ("later", "text"),
    [
        ([f"<p>{SECOND}</p>"], SECOND),
        (
            [f"<h2>More</h2><p>{SECOND}</p>", "<div><h2>Last</h2><p>End.</p></div>"],
            f"More {SECOND} Last End.",
        ),
    ],
    ids=["plain", "headed"],
)
def test_extracts_full_article_split_across_containers(outer, box, later, text):
    parts = "".join(
        f"<{box}>{part}</{box}>" for part in [f"<h1>Title</h1><p>{FIRST}</p>", *later]
    )
    assert (
        main_text(f"<{outer}>{parts}</{outer}><div><p>{ASIDE}</p></div>")
        == f"Title {FIRST} {text}"
    )


def test_keeps_short_sections_of_main_element():
    page = f"<main><section><h1>Title</h1><p>{FIRST}<p>{SECOND}</section><section><p>End.</section></main>"
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&#33; &eacute;\n\t c</p>", "a &lt; b! é c"),
        (
            "<p>un<b>bro</b>ken, 1 < 2 <a href='a>b'>link</a></p>",
            "unbroken, 1 < 2 link",
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><STYLE>p{}</STYLE><!-- <p>no --><p>yes',
            "yes",
        ),
        ("</div></p><p>kept</p><script>never closed", "kept"),
        (f"<nav>{ASIDE}</nav>{LINKS}", ""),
        ("plain text", "plain text"),
    ],
)
def test_converts_markup_to_plain_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("junk", ["<", "<a ", "<!--", '<a b="', "<div>", "<script "])
def test_malformed_markup_takes_linear_time(junk):
    assert main_text(f"<article>{BODY}</article>" + junk * 30_000) is not None


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{FIRST}</p>" * 3000
    rows = [(1, None), (None, ""), (2, BODY), (2, BODY), (3, long_page)]
    result_df = extract_main_text(
        with_conflicting_columns(
            table(spark, "page_id long, html string", rows), "text"
        )
    )
    assert result_df.columns == ["page_id", *CONFLICTING_COLUMNS, "text"]
    assert [row.text for row in result_df.collect()] == [
        "",
        "",
        ARTICLE,
        ARTICLE,
        " ".join([FIRST] * 3000),
    ]
    assert extract_main_text(table(spark, "html string", [])).collect() == []


def test_extracts_article_text_from_sample_pages(spark, data_dirs):
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.page_texts(spark, data_dirs["medium"]).collect()
    }
    for page in sample_rows(data_dirs["medium"], "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page["page_id"]] == (text, len(text))
