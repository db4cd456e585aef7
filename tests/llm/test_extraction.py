"""Tests for HTML block parsing and for the block labeller on held-out pages. All markup is synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm import extraction, queries
from airledger.llm.html_blocks import parse_html
from airledger.llm.page_layout import PageLayout
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm import sites
from tests.llm.corpus import prose, read_sample_table, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )


def exact_match_rate(labeller) -> float:
    sources, texts = zip(*map(sites.page, range(1000, 1300)))
    return sum(
        map(str.__eq__, extraction.predict_main_texts(sources, labeller), texts)
    ) / len(texts)


@pytest.fixture(scope="module")
def labeller(spark):
    return extraction.fit_labeller(
        pages(
            spark, [(n, None, sites.page(n)[0]) for n in range(300)] + [(0, None, None)]
        )
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F642;&nbsp;x &unknown; 1 < 2",
            ["<p> &amp; é🙂 x &unknown; 1 < 2"],
        ),
        (
            "<script>'<p>no</p>'</SCRIPT><style>p{}</style><!-- <p>no --><p title='a>b'>yes",
            ["yes"],
        ),
        (
            "<div hidden><p>no</div><p style='display: none'>no<p>yes<svg><text>no</text></svg><svg/>!",
            ["yes!"],
        ),
        ("</div></p>yes<script>never closed", ["yes"]),
        ("yes<!-- never closed <p>no", ["yes"]),
    ],
)
def test_parse_html_extracts_only_visible_text(source, blocks):
    assert [block.text for block in parse_html(source).blocks] == blocks


TAGS = "p div a b li ul td tr table h1 article main header body svg script".split()
HTML_FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", "<{} class=ad>")
] + [*"<>\"'=&x ", "words"]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_malformed_html_yields_features_and_labels_for_every_block(source):
    layout = PageLayout(parse_html(source), {})
    assert (
        len(layout.paths())
        == len(layout.measures())
        == len(layout.weak_labels())
        == len(layout.blocks)
    )


def test_weakly_supervised_labeller_handles_all_markup_styles(labeller):
    assert exact_match_rate(labeller) >= 0.97


def test_supervised_labeller_learns_from_block_context(spark):
    def make_page(seed: int) -> tuple[str, str]:
        """Build a page where only position after the heading distinguishes main text from other paragraphs."""
        lines = [prose(100 * seed + n, 10) for n in range(8)]
        start = 1 + seed % 6
        before, after = (
            "".join(f"<p>{line}" for line in part)
            for part in (lines[:start], lines[start:])
        )
        return f"{before}<h3>start</h3>{after}", "\n".join(lines[start:])

    supervised_labeller = extraction.fit_labeller(
        make_df(spark, list(map(make_page, range(120))), "html string, text string"),
        "text",
    )
    sources, texts = zip(*map(make_page, range(200, 230)))
    assert extraction.predict_main_texts(sources, supervised_labeller) == list(texts)


def test_extracts_text_for_every_edge_case_page(spark, labeller):
    source, text = sites.page(5000)
    lines = [prose(n, 30) for n in range(6000)]
    long_page = f"<nav><a>Home</a></nav><article><h1>Title 🙂</h1>{''.join(f'<p>{line}' for line in lines)}</article>"
    expected = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (3, "u", "<script>x</script><nav><a href=/>Home</a></nav>", ""),
        (None, "u", source, text),
        *[(4, "u", "<div>" * 20_000 + source, text)] * 2,
        (5, "u", long_page, "\n".join(["Title 🙂", *lines])),
    ]
    result_df = extraction.extract_main_text(
        pages(spark, [row[:3] for row in expected]), labeller
    )
    assert Counter(collect_rows(result_df)) == Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in expected
    )


def test_empty_input_returns_no_rows_and_untrained_labeller_keeps_all_blocks(spark):
    untrained_labeller = extraction.fit_labeller(pages(spark, []))
    assert extraction.extract_main_text(pages(spark, []), untrained_labeller).isEmpty()
    assert extraction.predict_main_texts(["<nav>a</nav><p>b"], untrained_labeller) == [
        "a\nb"
    ]


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(source: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    sample_pages = read_sample_table(sample_dir, "pages")
    result_df = queries.page_main_texts(spark, sample_dir).select("page_id", "text")
    assert dict(collect_rows(result_df)) == dict(
        zip(sample_pages.page_id, map(extract_article_text, sample_pages.html))
    )
