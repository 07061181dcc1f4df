"""Tests for main-text extraction: markup rules, repeated boilerplate and consistency across shard counts."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_dataframe, sort_rows, rows_of
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.html_blocks import Zone, extract_blocks
from tillhouse.llm.page_stream import BoilerplateRules
from tillhouse.llm.suffix_array import find_shared_runs, suffix_array

MENU = "<ul><li>Home<li>News<li>Sport<li>Our shop<li>About us</ul>"
FOOTER = generate_prose(1001, 12)
NOTICE = generate_prose(1002, 10)


def run_extraction(spark, pages: list[tuple], **options) -> list[tuple]:
    pages_df = with_conflicting_columns(
        create_dataframe(spark, "page_id long, url string, html string", pages)
    )
    return rows_of(extract_main_text(pages_df, **options).select("page_id", "text"))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=14), max_size=6),
    st.integers(1, 4),
    st.integers(2, 3),
)
def test_suffix_array_and_shared_runs_match_brute_force(texts, length, min_docs):
    tokens = [token for text in texts for token in text]
    assert suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )

    docs_by_ngram = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            docs_by_ngram[tuple(text[i : i + length])].add(doc_id)
    doc_ids = np.repeat(np.arange(len(texts)), np.array(list(map(len, texts)), int))
    actual = [
        tuple(tokens[i : i + length])
        for i in find_shared_runs(np.array(tokens, int), doc_ids, length, min_docs)
    ]
    assert sorted(actual) == sorted(
        ngram for ngram, doc_ids in docs_by_ngram.items() if len(doc_ids) >= min_docs
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;\n\t b&#33;<br>c<b>d</b> <i>e<p>&lt;f&gt;", ["a & b! cd e", "<f>"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a<![if x]>",
            ["a"],
        ),
        (
            "<nav>n</nav><p>out<main>m<article>a<aside>s</aside>b</article></main><footer>f",
            ["a", "b"],
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>t</h1>by x</header>a<form>f</form></article>",
            ["t", "a"],
        ),
        (
            "<body class=has-sidebar><div class=top-ad>x</div><div class=reader>a<span class=ad>x</span> b",
            ["a b"],
        ),
        (
            "<p>a</p><div id=comments><article>c</article></div><p hidden>h<div role=dialog>d</div>",
            ["a"],
        ),
        (
            "<div><a href=x>only a link</a></div><p>text with <a href=x>one</a></p>",
            ["text with one"],
        ),
        ("<p hidden>h<div>a</div>b<div>c", ["a", "b", "c"]),
        ("<div>" * 5000 + "deep" + "</i>" * 5000, ["deep"]),
        (
            "1 < 2 <SVG/><IMG alt='a > b'>3<P CLASS = 'Ad'>x</P>4<a href='open"
            + "<a " * 50_000,
            ["1 < 2 3", "4"],
        ),
        (
            "<form>f<article>a</article></form><div class=content-sidebar-wrap><main><article>b",
            ["a", "b"],
        ),
    ],
    ids=range(11),
)
def test_markup_separates_content_blocks_from_boilerplate(html, blocks):
    assert [
        text for zone, text in extract_blocks(html) if zone != Zone.AROUND
    ] == blocks


@pytest.mark.parametrize(
    "shard_bytes", [3 << 20, 9000], ids=["one shard", "many shards"]
)
def test_removes_unmarked_boilerplate_and_preserves_duplicate_articles(
    spark, shard_bytes
):
    articles = [generate_prose(n if n >= 5 else 0, 70) for n in range(60)]
    articles[4] = articles[4].replace(" ", " changed ", 1)

    def build_page(n: int) -> str:
        paragraphs = "".join(f"<p>{line}" for line in articles[n].split("\n"))
        return f"{MENU}<div>{NOTICE if n % 3 == 0 else ''}</div>{paragraphs}<div>{FOOTER} Page {n}</div>"

    pages = [(n, f"http://a.example/{n}", build_page(n)) for n in range(60)] + [
        (60, "http://b.example", f"<p>{FOOTER}")
    ]
    expected = [text.replace("\n", "\n\n") for text in [*articles, FOOTER]]
    assert run_extraction(spark, pages, shard_bytes=shard_bytes) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "shard_bytes",
    [3 << 20, 9000, 5000, 40],
    ids=["one", "large", "mixed", "single pages"],
)
def test_boilerplate_threshold_is_inclusive_for_any_shard_size(spark, shard_bytes):
    common = [generate_prose(2000 + n, 10) for n in range(10)]
    rare = [generate_prose(3000 + n, 10) for n in range(12)]
    pages = [
        (
            n,
            "x://a",
            f"<p>{common[n % 10]}<p>{generate_prose(n, 40, 40)}<p>{rare[n // 9]}",
        )
        for n in range(100)
    ]
    expected = [
        (n, f"{generate_prose(n, 40, 40)}\n\n{rare[n // 9]}") for n in range(100)
    ]
    assert (
        run_extraction(
            spark,
            pages,
            rules=BoilerplateRules(rotating_share=0.1),
            shard_bytes=shard_bytes,
        )
        == expected
    )


def test_removes_only_site_wide_boilerplate_inside_article_tags(spark):
    def build_paragraphs(n: int) -> list[str]:
        return [generate_prose(n, 30), *[NOTICE] * (n % 2)]

    pages = [
        (
            n,
            "x://a",
            f"<article><p>{'<p>'.join(build_paragraphs(n))}<p>{FOOTER}</article>",
        )
        for n in range(10)
    ]
    duplicates = [(n, "x://b", f"<article>{FOOTER}</article>") for n in range(10, 20)]
    unmarked_duplicates = [(n, "x://c", f"<p>{FOOTER}") for n in (20, 21)]
    expected = [
        (n, "\n\n".join(build_paragraphs(n)) if n < 10 else FOOTER) for n in range(22)
    ]
    assert run_extraction(spark, pages + duplicates + unmarked_duplicates) == expected


def test_handles_edge_case_pages(spark):
    long_text = generate_prose(1, 60_000, 60_000)
    duplicate_page = (4, "x://a", f"<p>{FOOTER}<p>{NOTICE}")
    pages = [
        (1, None, None),
        (2, "", ""),
        (None, "no host", "a"),
        (3, "x://b", long_text),
        duplicate_page,
        duplicate_page,
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, "a"),
        (3, long_text),
        *[(4, f"{FOOTER}\n\n{NOTICE}")] * 2,
    ]
    assert run_extraction(spark, pages, shard_bytes=100_000) == sort_rows(expected)
    assert run_extraction(spark, []) == []
