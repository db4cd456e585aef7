"""Tests for benchmark decontamination using verbatim, re-parameterised and near-miss synthetic questions."""

from collections import Counter

import pytest

from airledger.llm import decontamination, queries
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    read_sample_table,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = "{} buys {} {} of rice and gives {} {} to {}. How much rice does {} have after paying ${} to {}?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Anna", 12, "kg", 5, "kg", "Omar", "Anna", "3.50", "Omar"
)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, "Which river is longest here?"),
    (3, "Yes it is"),
    (4, None),
    (5, prose(50, 60)),
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return with_conflicting_columns(make_df(spark, rows, "item_id bigint, text string"))


@pytest.mark.parametrize("max_broadcast_rows", [10**5, 0])
def test_flags_verbatim_and_reparameterised_items_but_not_near_misses(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    cases = {
        BENCHMARK_ITEM: (1, False),
        BENCHMARK_ITEM.upper().replace(" ", " \n"): (1, False),
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200", "pounds", "seven", "pounds", "Li", "Zoë", 9, "Li"
        ): (1, True),
        QUESTION_TEMPLATE.format("anna", 8, "g", 2, "g", "omar", "anna", 1, "omar"): (
            1,
            True,
        ),
        "which river is LONGEST here": (2, False),
        " ".join(prose(50, 60).split()[20:34]): (5, False),
        # Using four people instead of two, or two units instead of one, makes it a different question.
        QUESTION_TEMPLATE.format("Zoë", 8, "g", 2, "g", "Li", "Max", 9, "Ben"): (
            None,
            None,
        ),
        QUESTION_TEMPLATE.format("Zoë", 8, "tons", 2, "cups", "Li", "Zoë", 9, "Li"): (
            None,
            None,
        ),
        " ".join(prose(50, 60).split()[20:30]): (None, None),
        "Yes it is": (None, None),
    }
    rows = [
        (n, f"{prose(n, 30)} {passage} {prose(n + 20, 30)}")
        for n, passage in enumerate(cases)
    ]
    result_df = decontamination.flag_contamination(
        documents(spark, rows), benchmark(spark)
    )
    expected = [
        (n, item_id is not None, item_id, reparameterised)
        for n, (item_id, reparameterised) in enumerate(cases.values())
    ]
    assert (
        sorted(
            collect_rows(
                result_df.select("doc_id", "contaminated", "item_id", "reparameterised")
            )
        )
        == expected
    )


def test_handles_edge_case_rows_and_detects_contamination_at_end_of_document(spark):
    contaminated_rows = [
        (8, f"{prose(0, 150_000)} {BENCHMARK_ITEM}"),
        (None, BENCHMARK_ITEM),
        (30, f"{BENCHMARK_ITEM} " * 500),
        (30, f"{BENCHMARK_ITEM} " * 500),
    ]
    corpus_df = documents(spark, make_edge_case_rows() + contaminated_rows)
    result_df = decontamination.flag_contamination(corpus_df, benchmark(spark)).select(
        "doc_id", "n_items", "coverage"
    )
    expected = [(doc_id, 0, None) for doc_id, _ in make_edge_case_rows()] + [
        (doc_id, 1, 1.0) for doc_id, _ in contaminated_rows
    ]
    assert Counter(collect_rows(result_df)) == Counter(expected)
    clean_df = decontamination.drop_contaminated(
        corpus_df, benchmark(spark, [(None, BENCHMARK_ITEM)])
    )
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert Counter(row[:2] for row in collect_rows(clean_df)) == Counter(
        make_edge_case_rows()
    )


def test_empty_tables(spark):
    result_df = decontamination.flag_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert collect_rows(result_df.select("contaminated")) == [(False,)]
    assert decontamination.flag_contamination(
        documents(spark, []), benchmark(spark)
    ).isEmpty()


def test_sample_corpus_contamination_matches_substring_search(spark, sample_dir):
    items = [text.upper() for text in read_sample_table(sample_dir, "benchmark").text]
    expected = {
        doc_id: any(map(text.upper().__contains__, items))
        for doc_id, text in read_sample_rows(sample_dir)
    }
    result_df = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(collect_rows(result_df)) == expected and any(expected.values())
