"""Tests for extracting main text from HTML. The pages and their malformed markup are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import queries
from reelwise.llm.html_extraction import extract_main_text
from reelwise.llm.html_outline import outline
from tests.llm.corpus import make_random_text
from tests.support import assert_same_rows, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
MARKUP = "<p> </p> <li> <td> <tr> <div </div> <a> <svg> <nav> <article> <![x <!-- --> &# & > x"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;&amp;amp; &#233; <p>d<br>e", ["a bc &amp; é", "d e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ("<div>a<div>b</div>c</div><ul><li>d<li>e</ul>", ["a", "b", "c", "d", "e"]),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            "x<article><header><h1>a</h1><p>by</p></header>b <i class=ad>buy</i>c</article>",
            ["a", "b c"],
        ),
        (
            "<main><p>a</p><div id=readerComments><article>first!</article></div></main>",
            ["a"],
        ),
        (
            "<div class='page with-sidebar'><h1>a</h1><p>b</p><div class=sidebar>s</div></div>",
            ["a", "b"],
        ),
        (
            "<div><a href=/>home</a></div><p class=lead>see <a href=/>this</a> too",
            ["see this too"],
        ),
        ("<p>a<p hidden>b<p>c<a href='cut", ["a", "c"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(10),
)
def test_extracts_text_blocks_from_single_page(page, expected):
    assert [block for block in outline(page)["blocks"] if block] == expected


@given(st.lists(st.sampled_from(MARKUP.split()), max_size=30))
@settings(deadline=None)
def test_subtree_ranges_stay_in_bounds_for_any_markup(fragments):
    result = outline("".join(fragments))
    assert all(
        1 <= first <= last <= len(result["blocks"])
        for _, first, last in result["subtrees"]
    )


def test_removes_unmarked_boilerplate_per_host_and_keeps_quotes(frame, no_broadcast):
    def make_page(page_id, host, *paragraphs):
        body = "".join(f"<p>{text}</p>" for text in paragraphs)
        markup = f"<div id=x{page_id}>Welcome</div><div>{body}<p>Thanks!</p></div><div>Imprint</div>"
        return page_id, f"http://{host}/{page_id}", markup

    articles = [
        [make_random_text(n, 30), *["A common quote."] * (n % 2)] for n in range(8)
    ]
    articles += [articles[0]] * 40
    pages = [make_page(n, "big.test", *text) for n, text in enumerate(articles)]
    result = extract_main_text(
        frame([*pages, make_page(99, "small.test", "Alone")], PAGES_SCHEMA)
    )
    expected = [(n, "\n".join(text), 3) for n, text in enumerate(articles)]
    expected.append((99, "Welcome\nAlone\nThanks!\nImprint", 0))
    assert_same_rows(result.select("page_id", "text", "template_blocks"), expected)


@pytest.mark.parametrize("region", ["main", "article"])
def test_removes_unmarked_boilerplate_inside_content_region(frame, region):
    pages, expected = [], []
    for n in range(20):
        # On the first two pages, the terms boilerplate is longer than the article.
        paragraphs = [
            make_random_text(n, 5 if n < 2 else 90),
            *["A common quote."] * (n % 2),
        ]
        body = "".join(f"<p>{text}</p>" for text in paragraphs)
        notice = "<div><p>This section is in English.</p></div>" * (n < 12)
        markup = f"<{region}>{notice}{body}<div>{make_random_text('terms', 40)}</div></{region}>"
        pages.append((n, f"http://big.test/{n}", markup))
        expected.append((n, "\n".join(paragraphs)))
    assert_same_rows(
        extract_main_text(frame(pages, PAGES_SCHEMA)).select("page_id", "text"),
        expected,
    )


def test_handles_edge_cases_and_column_name_collisions(frame):
    paragraphs = [make_random_text(n, 10) for n in range(10_000)]
    cases = [
        (1, "http://a.test/", None, ""),
        (2, "http://a.test/", "", ""),
        (None, None, "<p>😀", "😀"),
        *[(3, "http://a.test/3", "<p>same", "same")] * 9,
        (4, "no host", "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages = frame(
        [(*case[:3], 1, 2) for case in cases], f"{PAGES_SCHEMA}, text int, host int"
    )
    expected = [(page_id, url, text, len(text), 0) for page_id, url, _, text in cases]
    assert_same_rows(extract_main_text(pages), expected)
    assert collect_tuples(extract_main_text(frame([], PAGES_SCHEMA))) == []


def test_query_returns_exact_article_text(spark, tables):
    expected = []
    for page_id, url, markup in collect_tuples(
        pq.read_table(f"{tables}/pages.parquet")
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, tables).drop("template_blocks"), expected
    )
