"""Article extraction tests. Pages and hosts are synthetic; some HTML is deliberately malformed."""

import re
from collections import Counter
from html import unescape
from itertools import product

import pytest

from tests.llm.samples import (
    create_dataframe,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset
from tillhouse.llm import extraction, jobs
from tillhouse.llm.extraction import extract_articles, learn_host_paths
from tillhouse.llm.markup import Page

BODY, NOISE = prose(1, 40), prose(2, 200)
LINKS = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5))


def extract_best_text(html):
    page = Page(html)
    return page.text([max(page.containers(), key=lambda container: container.score)])


def test_extracts_full_articles_from_realistic_crawl(spark, corpus_dir):
    def parse_article(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    rows = read_rows(corpus_dir, "pages", "page_id", "url", "html")
    result = collect_multiset(jobs.article_texts(spark, corpus_dir).drop("path"))
    assert result == Counter(
        (page_id, url, *parse_article(html)) for page_id, url, html in rows
    )


@pytest.mark.parametrize(
    "html",
    [
        f"<header>{NOISE}</header><nav>{NOISE}</nav><div><p>{BODY}</div><aside>{NOISE}</aside>",
        f"<main><p>{BODY}</p></main><div id=comments><article>{NOISE}</article></div>",
        f"<body class='has-sidebar'><div class='post tag-ads'>{BODY}<p class=cookieNotice>Accept",
        f"<article>{BODY}<div class='ad-slot'>Buy</div><form><p>Sign up</form><ul>{LINKS}</ul>",
        f"<article>{BODY}<p hidden>a</p><span style='display: none'>b</span><p role=alert>c",
        f"<title>{NOISE}</title><SCRIPT>s = '</p><div>'</SCRIPT><!-- <p>no -->{BODY}<style>p{{",
        f"<article class=comments-open><h1></h1><p>{BODY}<aside><p>a</aside><p><form><div>b",
        f"<form><div class=sidebar-layout><div><h1>{BODY}</h1></div></div></form>",
        f"<table><tr><td><ul>{LINKS}</ul><td title='a > b'>{BODY}</span></table><p title='cut",
    ],
    ids=lambda html: html[:24],
)
def test_removes_boilerplate(html):
    assert extract_best_text(html) == BODY


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>un<b>bro</b>ken<br>line</p><p>\n next \t block",
            "unbroken line next block",
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9; &copy a < b &x;",
            "<b> &amp; éé © a < b &x;",
        ),
        (
            "<article><section>one</section><section>two <a href=x>three",
            "one two three",
        ),
        ("<nav>menu</nav><footer>legal</footer>", ""),
    ],
)
def test_decodes_entities_and_normalises_whitespace(html, expected):
    assert extract_best_text(html) == expected


def test_handles_pathological_markup_without_hanging():
    for fragment in (
        "<div class=a>",
        "<a b='",
        "<",
        "</i>",
        "<!--",
        "<script ",
        "<b = ",
    ):
        assert extract_best_text(f"<p>first {fragment * 20_000}").startswith("first")
    assert extract_best_text(f"&#{'9' * 9000};") == "�"


def test_learned_host_path_overrides_page_score_for_short_articles(spark):
    def make_page(n, article, sidebar):
        return f"<div class='story story-{n}'>{article}</div><div class=box>{sidebar}</div>"

    typical_rows = [
        (n, f"https://WWW.a.example/{n}", make_page(n, prose(n), "Hello"))
        for n in range(4)
    ]
    short_page = make_page(77, "Brief.", NOISE)
    rows = [
        *typical_rows,
        (4, "http://a.example:80/short", short_page),
        (5, "http://b.example/short", short_page),
        (6, "http://a.example/other-template", "<main>Elsewhere.</main>"),
        (
            7,
            "http://a.example/in-parts",
            make_page(7, "One.", "Hello") + make_page(7, "Two.", ""),
        ),
    ]
    pages = create_dataframe(spark, "pages", rows)
    assert learn_host_paths(pages).collect() == [
        ("a.example", "page>div.story.story-*", True, 2.0)
    ]
    texts = dict(extract_articles(pages).select("page_id", "text").collect())
    expected = [*map(prose, range(4)), "Brief.", NOISE, "Elsewhere.", "One. Two."]
    assert texts == dict(enumerate(expected))


def test_ignores_repeated_boilerplate_that_outscores_most_articles(spark):
    articles = [prose(n, 600 if n < 2 else 10) for n in range(9)]
    rows = [
        (
            n,
            "http://a.example",
            f"<div class=x>{NOISE}</div><div class=y>{article}</div>",
        )
        for n, article in enumerate(articles)
    ]
    result = extract_articles(create_dataframe(spark, "pages", rows))
    assert collect_multiset(result, "page_id", "text") == Counter(enumerate(articles))


def test_supports_many_templates_per_host(spark):
    rows, expected = [], []
    for css_class in map("".join, product("abcdefgh", "stuvwxyz")):
        for n in range(5):
            article, sidebar = (prose(len(rows)), "Hello") if n else ("Brief.", NOISE)
            html = f"<div class={css_class}>{article}<p class=tip>Buy</div><div class=box>{sidebar}</div>"
            rows.append((len(rows), "http://a.example", html))
            expected.append(article)
    edge_cases = [rows[0], (None, "http://a.example", None)]
    result = collect_multiset(
        extract_articles(create_dataframe(spark, "pages", rows + edge_cases)),
        "page_id",
        "text",
    )
    assert result == Counter([*enumerate(expected), (0, "Brief."), (None, "")])


LAYOUTS = [
    "<div class=c1>{menu}</div><div class=c2><div class=c3>{h1}{first}<div class=c4>{advert}</div>"
    "{rest}</div><div class=c5>{thread}</div><div class=c6><p>{teaser}</div></div><p>{notice}",
    "<div id=q><p>{notice}</div><div id=w>{h1}<div id=e>{first}{rest}</div><div id=r>{thread}",
    "<table><tr><td>{menu}<td>{h1}{first}{rest}<td>{teaser}<tr><td>{notice}</table>",
    "<div>{menu}</div><div><div>{h1}{first}{rest}</div><div>{thread}</div></div><div>{notice}",
    "<main><article>{h1}{first}<section>{rest}</section><p class=z>{advert}</article>{thread}",
    "<div class=k>{notice}</div>{menu}{h1}{first}{rest}<div class=m>{advert}</div>",
]


@pytest.mark.parametrize("few_paths", [0, 32])
def test_extracts_articles_without_semantic_class_names(spark, monkeypatch, few_paths):
    monkeypatch.setattr(extraction, "_FEW_PATHS", few_paths)
    rows, expected = [], []
    for page_id, (n, (host, layout)) in enumerate(
        product(range(12), enumerate(LAYOUTS))
    ):
        title, *paragraphs = [
            prose(page_id * 9 + i, 60 if i else 6) for i in range(2 + n % 6)
        ]
        html = layout.format(
            h1=f"<h1>{title}</h1>",
            first=f"<p>{paragraphs[0]}</p>",
            rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
            menu=f"<ul>{LINKS}</ul>",
            advert=f"Buy brand {n % 2}",
            notice=prose(7000, 70),
            teaser=prose(8000 + n, 50),
            thread="".join(
                f"<div><p>{prose(9000 + n + i, 40)}</div>" for i in range(n * 5 % 8)
            ),
        )
        rows.append((page_id, f"https://host{host}.example/{n}", html))
        expected.append(" ".join([title, *paragraphs]))
    result = extract_articles(create_dataframe(spark, "pages", rows)).collect()
    assert [
        (row.url, row.path) for row in result if row.text != expected[row.page_id]
    ] == []


def test_returns_one_result_per_edge_case_row(spark):
    long_text = prose(3, 100_000)
    expected = [
        *(
            (1, "http://a.example", None, ""),
            (2, None, "<p>text", "text"),
            (None, "?", "", ""),
        ),
        *[(3, "http://a.example/3", "plain", "plain")] * 2,
        (4, "http://a.example/4", long_text.replace(" ", "<p>"), long_text),
    ]
    pages = with_conflicting_columns(
        create_dataframe(spark, "pages", [row[:3] for row in expected])
    )
    result = collect_multiset(
        extract_articles(pages.withColumn("text", pages.url)), "page_id", "url", "text"
    )
    assert result == Counter((page_id, url, text) for page_id, url, _, text in expected)
