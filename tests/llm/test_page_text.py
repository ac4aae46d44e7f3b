"""All pages and URLs in this module are synthetic test data."""

import random
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, lit

from examlake.llm import jobs
from examlake.llm.alignment import longest_common_subsequence
from examlake.llm.html_lines import parse_page
from examlake.llm.page_text import _find_neighbours, extract_main_text
from tests.llm.support import read_rows
from tests.support import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_page_texts(spark, rows):
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"text": lit(1), "host": lit(2), "page": lit(3)}
    )
    return extract_main_text(pages_df).select("page_id", "text")


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        lines = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        return page["page_id"], page["url"], text, len(text)

    actual_df = jobs.page_texts(spark, sample_dir).drop("n_template_lines")
    assert_rows(actual_df, map(build_expected_row, read_rows(sample_dir, "pages")))


def test_removes_boilerplate_without_semantic_markup(spark, as_if_large):
    def build_page(n):
        host = ("big.example", "small.example")[n % 10 == 0]
        section = ("news", "shop", "wiki")[n % 3]
        html = wrap_in_divs(
            f"Welcome to {host}",
            f"Section {section}",
            f"Title {n}",
            "Thanks",
            f"Body {n}",
            "Legal",
        )
        return (
            n,
            f"https://{host.upper() if n % 7 else host}:80/{section}/{n}?x=1",
            html + wrap_in_divs("Thanks"),
        )

    rows = [build_page(n) for n in range(600)]
    assert_rows(
        extract_page_texts(spark, rows),
        [(n, f"Title {n}\nBody {n}") for n in range(600)],
    )


def test_handles_duplicates_single_page_hosts_and_edge_case_rows(spark):
    story_html = wrap_in_divs("Menu", "A story", "End")
    other_html = wrap_in_divs("Menu", "Another", "End")
    reprint_html = wrap_in_divs("Menu", "A story", "Reprinted", "End")
    article_template = (
        "<article><p>Same lead</p><p>{}</p><div>Follow us</div></article>"
    )
    cases = [
        (1, "http://a.example/1", story_html, "A story"),
        (1, "http://a.example/1", story_html, "A story"),
        (None, "a.example/1?utm=x#top", story_html, "A story"),
        (2, "http://a.example/2", story_html, "A story"),
        (3, "http://a.example/3", other_html, "Another"),
        (4, "http://a.example/4", reprint_html, "A story\nReprinted"),
        (5, "http://alone.example/1", story_html, "Menu\nA story\nEnd"),
        (6, None, other_html, "Menu\nAnother\nEnd"),
        (7, "", story_html, "Menu\nA story\nEnd"),
        (8, "http://a.example/5", None, ""),
        (9, "::not a url::", "", ""),
        (10, "http://b.example/1", article_template.format("One"), "Same lead\nOne"),
        (11, "http://b.example/2", article_template.format("Two"), "Same lead\nTwo"),
        (12, "http://c.example/1", wrap_in_divs(*range(20_000), "long"), "long"),
        (13, "http://c.example/2", wrap_in_divs("too", *range(20_000)), "too"),
    ]
    assert_rows(
        extract_page_texts(spark, [case[:3] for case in cases]),
        [(case[0], case[3]) for case in cases],
    )
    assert extract_page_texts(spark, []).isEmpty()


def assert_texts(spark, cases):
    rows = [
        (n, url, wrap_in_divs("Menu", *body, "End"))
        for n, (url, body, _) in enumerate(cases)
    ]
    assert_rows(
        extract_page_texts(spark, rows),
        [(n, text) for n, (_, _, text) in enumerate(cases)],
    )


def test_finds_comparison_pages_past_long_runs_of_duplicates(spark, as_if_large):
    story = (["A story"], "A story")
    reprint = (["A story", "Reprinted"], "A story\nReprinted")
    cases = [(f"run.example/{n:03}", *story) for n in range(300)]
    cases += [(f"turns.example/{n:03}", *(story, reprint)[n % 2]) for n in range(300)]
    cases += [
        (f"{host}.example/last", ["Another"], "Another") for host in ("run", "turns")
    ]
    cases += [
        (f"same.example/{n}", ["A story"], "Menu\nA story\nEnd") for n in range(10)
    ]
    assert_texts(spark, cases)


def test_query_strings_distinguish_pages_with_same_path_and_title(spark, as_if_large):
    cases = [
        (f"one.example/show?id={n:03}", ["Not found"], "Not found") for n in range(200)
    ]
    cases += [
        (f"one.example/show?id={n}", [f"Story {n}"], f"Story {n}")
        for n in range(200, 220)
    ]
    for n in range(3):
        cases += [
            (f"alias{n}.example/show?id={k}", [f"Story {k}"], f"Story {k}")
            for k in range(3)
        ]
        cases += [(f"alias{n}.example/", [f"Story {n}"], f"Story {n}")]
        body = ["A story", f"Visit {n}"]
        cases += [
            (
                f"lone.example/show?utm_source={n}&id=1#{n}",
                body,
                f"Menu\nA story\nVisit {n}\nEnd",
            )
        ]
        cases += [(f"paths.example/1?view={n}", body, f"A story\nVisit {n}")]
    assert_texts(spark, [*cases, ("paths.example/2", ["Another"], "Another")])


def test_neighbours_match_brute_force_search_per_host(spark, as_if_large):
    def find_nearest_paths(host, candidate_rows):
        path_by_outline = {}
        for _, path, outline in (row for row in candidate_rows if row[0] == host):
            path_by_outline.setdefault(outline[0], path)
        return " ".join(list(path_by_outline.values())[:3])

    random_choices = random.Random(0).choices
    hosts = sorted(random_choices("abcde", [1, 60, 3, 30, 6], k=500))
    rows = [
        (host, f"/{n:03}", random_choices(range(6), [200, 30, 3, 1, 1, 1]))
        for n, host in enumerate(hosts)
    ]
    neighbours_df = _find_neighbours(
        spark.createDataFrame(rows, "host string, place string, outline array<int>")
    )
    assert_rows(
        neighbours_df.select(
            "place", array_join("before.place", " "), array_join("after.place", " ")
        ),
        [
            (
                row[1],
                find_nearest_paths(row[0], rows[:n][::-1]),
                find_nearest_paths(row[0], rows[n + 1 :]),
            )
            for n, row in enumerate(rows)
        ],
    )


@pytest.mark.parametrize(
    "html, lines",
    [
        (
            "<P>a &amp;amp; \n b<b>c</b> &lt;p&gt; 1 < 2<p title='>'>d<br>e",
            ["a &amp; bc <p> 1 < 2", "d", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>x -->a<!-- cut',
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<div class="cookie-bar">c</div><p>a <span class=ad>x</span>b</p><p hidden>h</p>',
            ["a b"],
        ),
        (
            "<p>x</p><main><p>y</p><article><header><h2>a</h2>by</header><p>b</article></main>",
            ["a", "b"],
        ),
        (
            '<article>a</article><div id="comments"><article>a much longer comment</article></div>',
            ["a"],
        ),
        (
            '<form><div class="sidebar-left"><h1>a</h1><p>long enough</p><nav>n</nav></div>',
            ["a", "long enough"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/x">Shop</a></div><p>see <a href="/">it</a> now',
            ["see it now"],
        ),
        (
            '<ul><li class="ad">x<li>a</ul><p class="ad">x<p>b<svg/>c</i></div>',
            ["a", "bc"],
        ),
        (
            "<div>x</div><div><div><h1>a</h1></div> <p>long enough<p>b</div><div>y</div>",
            ["a", "long enough", "b"],
        ),
        (
            "<div> <h1>a long headline</h1> <p>b</p> </div><div><p>c</div>",
            ["a long headline", "b", "c"],
        ),
        (
            '<nav>a long menu</nav><article class="comments-open"><h1>a</h1></article>',
            ["a"],
        ),
        pytest.param(
            "<div>" * 50_000 + "&#" + "9" * 5000 + ";<a href='", ["�"], id="deep"
        ),
    ],
)
def test_parses_content_lines_from_html(html, lines):
    assert [line.text for line in parse_page(html)[1]] == lines


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_alignment_is_a_longest_common_subsequence(a, b):
    lcs_lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            lcs_lengths[i + 1][j + 1] = (
                lcs_lengths[i][j] + 1
                if x == y
                else max(lcs_lengths[i][j + 1], lcs_lengths[i + 1][j])
            )
    indices = longest_common_subsequence(a, b)
    b_iter = iter(b)
    assert len(indices) == lcs_lengths[-1][-1] and indices == sorted(set(indices))
    assert all(a[index] in b_iter for index in indices)
