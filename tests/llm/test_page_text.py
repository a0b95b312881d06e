"""Tests for HTML text extraction. All pages defined here are synthetic."""

import html
import re
from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_documents_df,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.alignment import lcs_indices
from tillhouse.llm.article import find_article_lines
from tillhouse.llm.html_lines import parse_page
from tillhouse.llm.page_text import extract_text

PAGE_SCHEMA = "page_id long, url string, html string"
BODY = f"<p>{random_text(1, 30)}</p><p>{random_text(2, 30)}</p>"
ARTICLE = ["Headline", random_text(1, 30), random_text(2, 30)]


def extract_single_page(markup):
    page = parse_page(markup)
    return [page.lines[index].text for index in find_article_lines(page, set())]


def make_non_semantic_page(seed, section="news"):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    lines = [
        f"Welcome to our {section} desk",
        random_text(seed, 30),
        random_text(-seed - 1000, 20),
        f"Read {seed} times",
    ]
    return f"<title>Story {seed}</title>" + "".join(f"<p>{line}</p>" for line in lines)


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if not i or not j:
            return 0
        if left[i - 1] == right[j - 1]:
            return lcs_length(i - 1, j - 1) + 1
        return max(lcs_length(i - 1, j), lcs_length(i, j - 1))

    indices = lcs_indices(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(
        len(left), len(right)
    )
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p>a<b>b</b> <i>c\n\t d<br>e<p>f", ["ab c d", "e", "f"]),
        (
            "<P>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; &am 1 < 2",
            ["<b> &amp; ééé &am 1 < 2"],
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<p>yes<span hidden>no<span>no</span>no</span> <svg><path/><text>no</text></svg>too",
            ["yes too"],
        ),
        ("<p>yes<script>never closed", ["yes"]),
        ('<p>yes<a href="never closed', ["yes"]),
        ("only text", ["only text"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 30_000 + "deep" + "</span>" * 30_000, ["deep"]),
    ],
    ids=range(9),
)
def test_parses_malformed_and_unusual_html_like_a_browser(markup, lines):
    assert extract_single_page(markup) == lines


@pytest.mark.parametrize(
    "markup",
    [
        f"<header><h1>Site</h1></header><main><article><header><h1>Headline</h1><p>By line</p></header>{BODY}"
        f"<div class='share-bar'>Share</div><article><p>{random_text(3, 90)}</p></article></article></main>"
        "<aside>Side</aside>",
        f"<div id=cookieNotice>Accept</div><div class='page has-sidebar'><div class=post><h1>Headline</h1>{BODY}</div>"
        f"<div class=sidebar>{random_text(3, 9)}</div><div id=comments><p>{random_text(4, 200)}</p></div></div>",
        f"<form><table><tr><td><a href=/>Home</a><br><a href=/a>About</a><td><h1>Headline</h1>{BODY}"
        "<tr><td>Legal</table></form>",
        f"<div class=x1><div class=x2><h1>Headline</h1></div><div class=x3>{BODY}</div></div>"
        f"<div class=x4><div class=x5><p>{random_text(3, 300)}</p></div><div class=x5><p>{random_text(4, 25)}</p></div></div>",
        f"<div class=x1><h1>Headline</h1>{BODY}<form><label>Mail</label><input></form></div>"
        f"<div><p>{random_text(3, 300)}</div>",
        f"<div class=fixed-header><article class=tag-cookies><h1>Headline</h1>{BODY}</article>{random_text(3, 300)}</div>",
    ],
    ids=["semantic", "named", "table", "anonymous", "outweighed", "misleading"],
)
def test_extracts_article_from_common_layouts(markup):
    assert (
        extract_single_page(
            f"<title>Headline | Site</title><body class='with-nav'>{markup}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "markup",
    [
        f"<div><h1>Headline</h1><p>Opening</p></div><div>{BODY}</div>",
        f"<div><h1>Headline</h1><div>Opening</div></div><div><div><div>{BODY}</div></div></div>",
    ],
)
def test_summary_or_date_below_headline_is_not_mistaken_for_full_body(markup):
    assert extract_single_page(f"<div>{markup}</div><div>Elsewhere</div>") == [
        ARTICLE[0],
        "Opening",
        *ARTICLE[1:],
    ]


LAYOUTS = {
    "nested": "{top}<div class=a><div class=b>{head}{body}</div>{side}</div>{comments}{bottom}",
    "sidebar first": "{top}<div class=a>{side}<div class=b>{head}{body}</div>{comments}</div>{bottom}",
    "apart": "{top}<div class=a>{head}</div><div class=b>{side}<div class=c>{body}</div>{comments}</div>{bottom}",
    "table": "{top}<table><tr><td>{side}<td>{head}{body}<tr><td>{comments}</table>{bottom}",
    "declared": "{top}<main><article>{head}{body}<div class=a>Follow us</div></article>{comments}</main>{side}{bottom}",
}
PARAGRAPH_TEMPLATES = [
    "<p>{}</p>",
    "<p class=t>{}",
    "<div>{}</div>",
    "<div class=t><p>{}</p></div>",
    "{}<br><br>",
]


@pytest.mark.parametrize("heading", ["<h1>{}</h1>", "<h2>{}</h2>", ""])
@pytest.mark.parametrize("paragraph", PARAGRAPH_TEMPLATES)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_uses_neighbour_page_to_extract_article_without_semantic_class_names(
    layout, paragraph, heading
):
    def make_article_lines(seed):
        return [
            random_text(seed, 5),
            random_text(seed + 1, 70),
            "Both pages quote this.",
            random_text(seed + 2, 60),
            random_text(seed + 3, 3),
        ]

    def make_page(seed):
        title, *texts = make_article_lines(seed)
        comments = "".join(
            f"<div class=k><b>{random_text(seed + n, 1)}</b><p>{random_text(seed + n, 50)}</div>"
            for n in (4, 5, 6)
        )
        parts = {
            "top": f"<title>{title}</title><div class=m><a href=/>{random_text(seed, 2)}</a></div><div>We use cookies.</div>",
            "head": heading.format(title),
            "body": "".join(map(paragraph.format, texts)),
            "side": f"<div class=s><h3>Elsewhere</h3><p>{random_text(seed + 7, 15)}</p></div>",
            "comments": f"<div class=l><h3>{seed} replies</h3>{comments}</div>",
            "bottom": "<div class=z>All rights reserved.</div>",
        }
        return parse_page(LAYOUTS[layout].format(**parts))

    target_page = make_page(10)
    neighbour_page = make_page(20)
    shared_indices = set(
        lcs_indices(
            *(
                [line.text for line in page.lines]
                for page in (target_page, neighbour_page)
            )
        )
    )
    assert [
        target_page.lines[index].text
        for index in find_article_lines(target_page, shared_indices)
    ] == make_article_lines(10)[not heading :]


@pytest.mark.parametrize("stretch_pages", [1, 64])
def test_removes_lines_shared_with_nearest_url(spark, stretch_pages):
    rows = [
        (
            n,
            f"https://Shop.example:80/{section}/{n}#top",
            make_non_semantic_page(n, section),
        )
        for n, section in enumerate(["news", "sport"] * 4)
    ]
    rows.append((99, "https://other.example/news/1", make_non_semantic_page(99)))
    pages_by_id = {
        row.page_id: row
        for row in extract_text(
            make_documents_df(spark, rows, PAGE_SCHEMA), stretch_pages
        ).collect()
    }
    for n in range(8):
        assert (pages_by_id[n].lines, pages_by_id[n].n_shared_lines) == (
            [random_text(n, 30), random_text(-n - 1000, 20)],
            2,
        )
    assert len(pages_by_id[99].lines) == 4


def test_duplicate_pages_and_shared_quotes_are_not_treated_as_boilerplate(spark):
    article_template = "<article><h1>{}</h1><p>Both quote this.</p><p>{}</p><div>Follow us</div></article>"
    rows = [
        (
            n,
            f"http://a.example/story?utm={n}",
            make_non_semantic_page(7) + f"<p>Visit {n}",
        )
        for n in (1, 2)
    ]
    rows += [
        (n, f"http://b.example/{n}", article_template.format(n, random_text(n, 20)))
        for n in (3, 4)
    ]
    lines_by_page = dict(
        extract_text(make_documents_df(spark, rows, PAGE_SCHEMA))
        .select("page_id", "lines")
        .collect()
    )
    assert (
        random_text(7, 30) in lines_by_page[1]
        and random_text(7, 30) in lines_by_page[2]
    )
    assert lines_by_page[3] == ["3", "Both quote this.", random_text(3, 20)]


def test_handles_edge_case_pages_and_empty_input(spark):
    long_page_lines = [random_text(n, 3) for n in range(20_000)]
    rows = [
        (1, None, "<p>no address"),
        (2, "not a url", None),
        (3, "http://a.example/", ""),
        (4, "http://a.example/", "<p>twice"),
        (4, "http://a.example/", "<p>twice"),
        (5, "http://a.example/long", "<p>".join(long_page_lines)),
        (None, "http://a.example/x", "<p>no id"),
    ]
    result_df = extract_text(
        with_conflicting_columns(make_documents_df(spark, rows, PAGE_SCHEMA))
    ).select("page_id", "lines")
    assert collect_sorted_tuples(result_df) == [
        (1, ["no address"]),
        (2, []),
        (3, []),
        (4, ["twice"]),
        (4, ["twice"]),
        (5, long_page_lines),
    ]
    assert extract_text(make_documents_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_page_articles_query_extracts_article_from_each_sample_page(spark, sample_data):
    expected = []
    for page in pq.read_table(f"{sample_data}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        row[:4] for row in queries.page_articles(spark, sample_data).collect()
    ) == sorted(expected)
