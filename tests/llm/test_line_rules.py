"""Tests for quality metrics against a Python reference, and for line rules on synthetic and labelled data."""

import random
from collections import Counter

import pytest

from airledger.llm import line_rules, queries
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    read_sample_table,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Long enough that one duplicate line stays below the repeated-word threshold.
ARTICLE = prose(1, 192)
MENU = "Home | World news | Sport | About us"


def measures(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng, fragments = random.Random(0), ["a ", "b ", "a\n", "\n", "c#\t", " ", "🙂\r\n"]
    rows = (
        make_edge_case_rows()
        + [(100 + n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
        + [(9, "a " * 50_000)]
    )
    result_df = line_rules.clean_lines(documents(spark, rows)).select(*METRIC_COLUMNS)
    assert Counter(collect_rows(result_df)) == Counter(measures(*row) for row in rows)


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    rule_by_line = {
        MENU: "navigation",
        "« Previous page": "navigation",
        "© 2026 Example Ltd. All Rights Reserved.": "boilerplate",
        "This site uses cookies to work.": "boilerplate",
        "photo of the day": "punctuation",
        "BUY!! NOW!! CHEAP!! TODAY!! ONLY!! HERE!! FOR!! YOU!!": "punctuation",
        "win### big$$$ with%%% this*** one&&& weird### trick$$$ now.": "punctuation",
        ARTICLE.split("\n")[0]: "repeated",
        "She asked: “Is it 5% or 6% of the whole?”": None,
        "A long sentence that was wrapped by hand and so goes on in the next": None,
    }
    rows = [(doc_id, f"{ARTICLE}\n{line}") for doc_id, line in enumerate(rule_by_line)]
    for row, (line, rule) in zip(
        sorted(line_rules.clean_lines(documents(spark, rows)).collect()),
        rule_by_line.items(),
    ):
        assert [name for name, count in row.removed.asDict().items() if count] == (
            [rule] if rule else []
        ), line
        assert row.kept and row.clean_text == (
            ARTICLE if rule else f"{ARTICLE}\n{line}"
        )


def test_keep_clean_drops_heavily_filtered_documents_and_preserves_columns(spark):
    menus = "\n".join(" | ".join(split_words(prose(n, 30))) for n in range(9))
    rows = [
        (1, f"{MENU}\n{ARTICLE}", 0, "x"),
        (2, f"{ARTICLE}\n{menus}", 0, "y"),
        (3, None, None, None),
    ]
    clean_df = line_rules.keep_clean(
        make_df(
            spark, rows, "doc_id bigint, text string, n_chars bigint, result string"
        )
    )
    assert collect_rows(clean_df) == [(1, ARTICLE, len(ARTICLE), "x")]
    assert line_rules.keep_clean(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("operator", [line_rules.keep_clean, line_rules.clean_lines])
def test_plan_evaluates_rules_once_without_shuffles_or_python_udfs(
    spark, sample_dir, operator
):
    query_execution = operator(
        queries.read_table(spark, sample_dir, "documents")
    )._jdf.queryExecution()
    physical_plan = query_execution.executedPlan().toString()
    assert not any(
        keyword in physical_plan for keyword in ("Exchange", "Python", "Arrow")
    )
    assert sum("lambdafunction" in node for node in physical_plan.split("+- ")) == 1


def test_quality_filter_matches_sample_corpus_labels(spark, sample_dir):
    result = queries.line_quality(spark, sample_dir).toArrow()
    assert sorted(collect_rows(result.select(METRIC_COLUMNS))) == sorted(
        measures(*row) for row in read_sample_rows(sample_dir)
    )
    labelled_results = (
        result.to_pandas()
        .merge(read_sample_table(sample_dir, "labels"))
        .query("not base_failed")
    )
    assert (labelled_results.kept == labelled_results.quality).mean() > 0.99
