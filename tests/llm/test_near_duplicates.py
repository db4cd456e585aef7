"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import near_duplicates, queries
from airledger.llm.components import find_connected_components
from airledger.llm.minhash import SimilarityConfig
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    split_words,
)


def brute_force_groups(rows: list[tuple], width: int, percent: int) -> Counter:
    def get_shingles(text: str | None) -> set:
        words = split_words(text, lower=True)
        return {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if (
            100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
            and group_ids[id_a] != group_ids[id_b]
        ):
            if (100 + percent) * len(a & b) >= percent * (len(a) + len(b)):
                min_label, max_label = sorted([group_ids[id_a], group_ids[id_b]])
                group_ids = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in group_ids.items()
                }
    return Counter(
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 85, 1024), (5, 80, 4)])
def test_groups_match_brute_force_for_chains_and_near_threshold_pairs(
    spark, width, percent, block
):
    rng, texts = random.Random(width), []
    for cluster in range(12):
        variants = [prose(100 + cluster, 40 + 25 * cluster)]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(0, 1 + cluster), rng
                )
            )
        texts += variants
    texts += [f"{prose(0, 60)} {prose(n, 1 + n // 3)}" for n in range(1, 60)] + [
        "ONE",
        "a b",
        "A  b",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = (
        make_edge_case_rows()
        + list(enumerate(texts, start=100))
        + [(99, apply_random_edits(make_edge_case_rows()[5][1], 50, rng))]
    )
    groups_df = near_duplicates.find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(width, percent), block
    )
    assert Counter(collect_rows(groups_df)) == brute_force_groups(rows, width, percent)


def test_candidate_pair_count_is_linear_for_large_duplicate_group(spark, monkeypatch):
    pair_counts = []
    original_with_both = near_duplicates._with_both

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_with_both(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_with_both", record_pair_count)
    rng, text = random.Random(0), prose(0, 300)
    rows = [(n, apply_random_edits(text, n % 3, rng)) for n in range(10, 3010)] + [
        (1, "b"),
        (1, "a"),
        (2, None),
        (None, text),
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert Counter(row[:2] for row in collect_rows(deduplicated_df)) == Counter(
        [rows[0], (1, "a"), (2, None), (None, text)]
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_minhash_collisions_have_binomial_mean_and_variance():
    similarity = SimilarityConfig(shingle_words=1, percent=80)
    collisions = []
    for trial in range(400):
        words = [f"w{trial}-{n}" for n in range(100)]
        shingle_sets = similarity.shingle_sets(
            pa.array([" ".join(words[:90]), " ".join(words[10:])])
        )
        assert similarity.holds(*shingle_sets) and not SimilarityConfig(1, 81).holds(
            *shingle_sets
        )
        collisions.append(np.equal(*similarity.signatures(shingle_sets)).sum())
    assert np.mean(collisions) == pytest.approx(0.8 * similarity.coordinates, rel=0.01)
    assert np.var(collisions) == pytest.approx(0.16 * similarity.coordinates, rel=0.2)
    assert min(collisions) > similarity.min_collisions()


def test_finds_connected_components_in_path_and_star_graphs(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = random.Random(0).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(500, 600)), (7000, 7000)]
    components_df = find_connected_components(
        make_df(spark, edges, "one bigint, other bigint").repartition(5)
    )
    assert sorted(collect_rows(components_df)) == [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    groups_df = queries.near_duplicate_components(spark, sample_dir)
    assert Counter(collect_rows(groups_df)) == brute_force_groups(
        read_sample_rows(sample_dir), 3, 85
    )
