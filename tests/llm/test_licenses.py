"""Tests for licence matching and inheritance on a synthetic source tree."""

import textwrap
from collections import Counter

import pytest

from airledger.llm.license_templates import (
    LICENSE_NOTICES,
    ALL_RIGHTS_RESERVED,
    standard_templates,
)
from airledger.llm.licenses import MIN_SIMILARITY, TemplateIndex, scan_licenses
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import prose, with_conflicting_columns

INDEX = TemplateIndex(standard_templates())


def declared(text: str) -> str | None:
    return INDEX.declared(text, False, MIN_SIMILARITY)[1]


def files(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, path string, text string")
    )


@pytest.mark.parametrize("licence", LICENSE_NOTICES)
def test_detects_notice_in_rewrapped_comment(licence):
    comment = textwrap.indent(textwrap.fill(LICENSE_NOTICES[licence], 70), " * ")
    assert (
        declared(
            f"/*\n * Copyright 2026 Example Ltd. All rights reserved.\n *\n{comment}\n */\nint x;"
        )
        == licence
    )


@pytest.mark.parametrize(
    ("line", "licence"),
    [
        ("// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        ("Distributed under the MIT licence.", "MIT"),
        (
            "This work is licensed under the GNU General Public License, version 2.",
            "GPL-2.0",
        ),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("They lost their driving license under the sofa.", None),
        ("Human rights are not reserved for a few.", None),
        ("See the license.", None),
    ],
)
def test_identifies_short_declarations_and_ignores_unrelated_prose(line, licence):
    assert declared(f"{prose(1, 100)}\n{line}\n{prose(2, 100)}") == licence


def test_inverted_index_matches_brute_force_cosine_similarity():
    query_vector = INDEX.vector(
        "Released under version 2.0 of the Apache License, as is"
    )
    template_vectors = [
        INDEX.vector(template_text) for _, template_text in standard_templates()
    ]
    similarities = [
        sum(weight * vector.get(term, 0) for term, weight in query_vector.items())
        for vector in template_vectors
    ]
    assert INDEX.nearest("Released under version 2.0 of the Apache License, as is")[
        0
    ] == pytest.approx(max(similarities))


def test_files_inherit_from_the_nearest_recognised_licence_file(spark):
    mit = ("MIT", "inherited", "app/LICENSE")
    isc = ("ISC", "inherited", "app/vendor/lib/COPYING.txt")
    no_licence = (None, "none", None)
    cases = [
        (1, "app/LICENSE", LICENSE_NOTICES["MIT"], "MIT", "own", "app/LICENSE"),
        (2, "app/LICENSE-2", LICENSE_NOTICES["ISC"], "ISC", "own", "app/LICENSE-2"),
        (3, "app/vendor/lib/COPYING.txt", LICENSE_NOTICES["ISC"], "ISC", "own", isc[2]),
        (4, "app/src/LICENSE", "Ask us.", *mit),
        (5, "app/src/deep/er/main.c", None, *mit),
        (
            6,
            "app/src/license.c",
            f"{prose(0, 120_000)}\n{LICENSE_NOTICES['GPL-3.0']}",
            "GPL-3.0",
            "own",
            "app/src/license.c",
        ),
        (7, "/app//vendor/./lib/x.c", "", *isc),
        (8, "app/vendor/library/x.c", "int x;", *mit),
        (8, "app/vendor/library/x.c", "int x;", *mit),
        (None, "app/x.c", "int x;", *mit),
        (9, "application/x.c", "int x;", *no_licence),
        (10, "", "int x;", *no_licence),
        (11, None, "int x;", *no_licence),
        (12, None, "All rights reserved.", ALL_RIGHTS_RESERVED, "own", None),
    ]
    result_df = scan_licenses(files(spark, [row[:3] for row in cases])).drop(
        "similarity"
    )
    assert Counter(collect_rows(result_df)) == Counter(
        row[:2] + row[3:] for row in cases
    )


def test_root_licence_applies_to_all_files_and_empty_input_returns_no_rows(spark):
    rows = [
        (1, "LICENSE.md", LICENSE_NOTICES["MIT"]),
        (2, "x.c", ""),
        (3, "a/b/x.c", ""),
    ]
    assert (
        collect_rows(scan_licenses(files(spark, rows)).select("license"))
        == [("MIT",)] * 3
    )
    assert scan_licenses(files(spark, [])).isEmpty()
