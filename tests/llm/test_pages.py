"""Test URL filtering and main-text extraction from HTML pages."""

import random

from hypothesis import given
from hypothesis import strategies as st

from cellarscope.llm.html_text import LineBlockConfig, extract_text, extract_main_text
from cellarscope.llm.jobs import URL_RULES
from cellarscope.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    train_url_model,
)
from tests.llm.corpus import WORDS, prose, table

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def make_labelled_url(seed: int) -> tuple[str, bool]:
    rng = random.Random(seed)
    word = rng.choice(WORDS)
    random_domain = "".join(rng.choices("abcdefxyz0123456789", k=18))
    url_variants = [
        f"https://www.{word}.com/{word}/{seed}.html",
        f"https://{word}.org/?page={seed}",
        f"http://news.{word}.net/{seed}/{word}",
        f"http://{random_domain}.com/{word}/{seed}.html",
        f"https://www.{word}.zzz/{word}/{seed}.html",
        f"https://{word}.org/?a=1&b=2&c=3&d=4&e={seed}",
        f"https://www.{word}.com/{word}/{seed}.exec",
    ]
    return url_variants[seed % 7], seed % 7 > 2


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "://com/de/": ("com", "/de/", "com/de/", BLOCK),
        "http://telecom/de/": ("telecom", "/de/", None, ALLOW),
        "http://É.org?to=http://b.com/de/": ("É.org", "", None, ALLOW),
        "ftp://u@a.com:21/de/\nx": ("u@a.com:21", "/de/\nx", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    model = train_url_model(table(spark, [], LABELLED_URL_SCHEMA))
    pages_df = table(spark, [(url,) for url in expected], "url string")
    assert {
        row.url: row[1:5] for row in filter_urls(pages_df, model, URL_RULES).collect()
    } == expected
    tied_df = filter_urls(
        pages_df, model, [UrlRule(ALLOW, "com"), UrlRule(BLOCK, "com")]
    )
    assert tied_df.dropna(subset="rule").select("verdict").collect() == [(BLOCK,)]


def test_model_classifies_unseen_urls_and_handles_edge_cases(spark):
    rows = [make_labelled_url(seed) for seed in range(1400)]
    model = train_url_model(
        table(spark, [*rows[:700], (None, True), ("x", None)], LABELLED_URL_SCHEMA)
    )
    predictions = filter_urls(
        table(spark, rows[700:], LABELLED_URL_SCHEMA), model
    ).collect()
    assert (
        sum((row.verdict == BLOCK) == row.blocked for row in predictions) >= 0.98 * 700
    )

    edge_case_urls = [None, "", "://", "🍺", "http://a.com/" + "é9/" * 100_000] * 2
    pages_df = table(spark, [(url,) for url in edge_case_urls], "url string")
    pages_df = pages_df.selectExpr(
        "*", "1 AS features", "2 AS probability", "3 AS host", "4 AS row"
    )
    predictions = filter_urls(pages_df, model).collect()
    assert [(row.features, row.probability, row.row) for row in predictions] == [
        (1, 2, 4)
    ] * len(edge_case_urls)
    assert all(
        0 <= row.block_score <= 1 and row.host in ("", "a.com") for row in predictions
    )
    assert filter_urls(pages_df.limit(0), model).collect() == []


def test_single_class_model_always_predicts_that_class(spark):
    labelled_df = table(
        spark, [("http://a.com/", False), ("http://a.com/", True)], LABELLED_URL_SCHEMA
    )
    predictions_df = filter_urls(labelled_df, train_url_model(labelled_df))
    assert {row.verdict for row in predictions_df.collect()} == {BLOCK}


FIRST = prose(1, 90)
SECOND = prose(2, 60)
ASIDE = prose(3, 12)


def test_removes_boilerplate_and_preserves_article_content():
    page = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p > a {{}}</style>
        <script>document.write("<p>{ASIDE}</p>")</script></head><body class="has-sidebar">
        <header><h1>Site</h1><p>{FIRST}</p></header><nav><a href="/">Home</a></nav>
        <div id="cookie-notice">{SECOND}</div><!-- <p>{ASIDE}</p> --><div>{ASIDE}</div>
        <div class="page with-sidebar"><article>
        <header><h1 title="a > b">Hops &amp; malt</h1></header>
        <P>One\n\t<b>bo</b>ld&nbsp;word &lt;p&gt; &#233;&#x1F37A; 1 < 2<br>Next line
        <div class="ad slot"><p>{FIRST}</div><p>{SECOND}<ul><li>a<li><a href="/b">b</a></ul>
        <p hidden>{ASIDE}<p style="display: none">{ASIDE}<form><label>Mail</label></form>
        <div><div><p>End.</p></div></div><section id="comments"><p>{FIRST}</p></section>
        <article>{ASIDE}</article></article></div><aside>{FIRST}</aside><footer>{FIRST}"""
    assert extract_main_text(page).split("\n") == [
        "Hops & malt",
        "One bold word <p> é🍺 1 < 2",
        "Next line",
        SECOND,
        "a",
        "b",
        "End.",
    ]


def test_extracts_by_text_density_without_semantic_markup():
    links = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in WORDS)
    page = f"""<div><p>{ASIDE}</p></div><div><ul>{links}</ul></div>
        <div><h2>Title</h2><div>{FIRST}</div><div>Short.</div><p>{SECOND}</p><p>Bye.</p></div>
        <div><div>{ASIDE}</div></div>"""
    assert extract_main_text(page).split("\n") == [
        "Title",
        FIRST,
        "Short.",
        SECOND,
        "Bye.",
    ]
    assert (
        extract_main_text(page, LineBlockConfig(surge_chars=10, surge_share=0)).count(
            ASIDE
        )
        == 2
    )


def test_keeps_all_dense_blocks_and_prefers_short_article_to_long_advert():
    page = (
        f"<div><p>{FIRST}</p></div><div><p>{ASIDE}</p></div><div><p>{SECOND}</p></div>"
    )
    assert extract_main_text(page) == f"{FIRST}\n{SECOND}"
    assert (
        extract_main_text(f"<div class='ad'>{FIRST}</div><article>Hi.</article>")
        == "Hi."
    )
    assert (
        extract_main_text(f"<form><nav>Menu</nav><main><p>{ASIDE}</main></form>")
        == ASIDE
    )


def test_keeps_content_wrappers_that_resemble_boilerplate():
    title = '<div class="post-header"><h1 id="related-work">Title</h1></div>'
    article = f'<article class="tag-social">{title}<p>{FIRST}</article>'
    page = f'<form><div class="content-sidebar">{article}<div class="sidebar">{SECOND}</div></form>'
    assert extract_main_text(page) == f"Title\n{FIRST}"


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' a&#;9!-", "<p>", "</div>", "<article", "<script>"])
    )
)
def test_malformed_html_yields_normalized_non_empty_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_extract_text_handles_null_empty_large_and_duplicate_pages(spark):
    paragraphs = [prose(seed, 20) for seed in range(20_000)]
    expected = {
        None: "",
        "": "",
        "<nav>Menu</nav>": "",
        "plain  text": "plain text",
        "<p>" + "<p>".join(paragraphs): "\n".join(paragraphs),
        "<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<a " * 50_000: "deep",
        "a &#" + "9" * 5000 + ";": "a �",
    }
    pages_df = table(
        spark, [(html, 1) for html in expected] * 2, "html string, text int"
    )
    actual = extract_text(pages_df).collect()
    assert dict(actual) == expected and len(actual) == 2 * len(expected)
    assert extract_text(pages_df.limit(0)).collect() == []
